"""Archived trips are removed from the raw table but still count toward summaries and the insert-once check."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.reads import count_reads
from tests.rows import arrow_table, at, attach, create_df, raw_row, values, write_file
from tripledger.plans.archive import archive_trips, summarize_archive_status
from tripledger.plans.restate import merge_late_rows
from tripledger.schemas import RAW_SCHEMA
from tripledger.session import setting

CUTOFF = at("2021-03-05 12:00")
ARCHIVED_ROWS = [raw_row(), raw_row(), raw_row("2021-03-05 11:59:59.999999")]
RETAINED_ROWS = [raw_row("2021-03-05 12:00", payment_type=2), raw_row(None)]


@pytest.mark.parametrize("attached", [False, True])
def test_interrupted_archive_can_be_retried_without_data_loss(
    spark, warehouse, stop_at_commit, attached
):
    if attached:
        attach(warehouse, ARCHIVED_ROWS + RETAINED_ROWS)
    else:
        warehouse.raw().append(create_df(spark, ARCHIVED_ROWS + RETAINED_ROWS))
    with stop_at_commit("raw_trip_data"), pytest.raises(InterruptedError):
        archive_trips(warehouse, CUTOFF)
    assert (
        warehouse.read("archived_trips").count(),
        warehouse.raw().read().count(),
    ) == (0, 5)
    for _ in range(2):
        archive_trips(warehouse, CUTOFF)
    assert_same_rows(warehouse.read("archived_trips"), create_df(spark, ARCHIVED_ROWS))
    assert_same_rows(warehouse.raw().read(), create_df(spark, RETAINED_ROWS))
    expected = [
        (date(2021, 3, 2), 2, 0, 2, 20.0),
        (date(2021, 3, 5), 1, 1, 2, 20.0),
        (None, 0, 1, 1, 10.0),
    ]
    assert_same_rows(summarize_archive_status(warehouse), expected)


def test_full_intervals_are_archived_in_a_single_scan(spark, warehouse, monkeypatch):
    attach(warehouse, ARCHIVED_ROWS + RETAINED_ROWS)
    reads = count_reads(warehouse.raw(), monkeypatch)
    warehouse.raw().archive_before(at("2021-03-02 23:00"))
    assert reads.value == len(ARCHIVED_ROWS + RETAINED_ROWS)
    assert_same_rows(
        warehouse.read("archived_trips"), create_df(spark, ARCHIVED_ROWS[:2])
    )


def test_null_pickups_are_retained_when_out_of_range_pickups_are_archived(
    spark, warehouse
):
    out_of_range_rows = [raw_row("0001-01-01 23:30", trip_period=None)] * 2
    retained_rows = [raw_row(None)] * 2 + [raw_row()]
    attach(warehouse, out_of_range_rows + retained_rows)
    raw = warehouse.raw()
    raw.archive_before(at("2021-01-01 23:00"))
    assert_same_rows(raw.read_archive(), create_df(spark, out_of_range_rows))
    assert_same_rows(raw.read(), create_df(spark, retained_rows))

    warehouse.raw().archive_before(at("2021-01-01 23:00"))
    assert (warehouse.raw().version, raw.unused_folders()) == (raw.version, [])


def test_skewed_interval_is_archived_by_multiple_tasks(spark, warehouse, tmp_path):
    for i in range(8):
        write_file(
            tmp_path / "hot" / f"{i}.parquet",
            arrow_table([raw_row()] * 1000, RAW_SCHEMA),
        )
    raw = warehouse.raw()
    raw.attach(str(tmp_path / "hot"))
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"):
        raw.archive_before(CUTOFF)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(raw.path, "archive").rglob("*.parquet")
    ]
    assert sum(row_counts) == 8000 and max(row_counts) < 8000 / 3
