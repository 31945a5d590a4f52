"""Test restating intervals that are already loaded."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, assert_summaries_current
from tests.rows import (
    at,
    attach,
    feed_row,
    create_df,
    write_landing_files,
    raw_row,
    resent_row,
)
from tripledger.plans.compaction import compact_raw
from tripledger.plans.restate import (
    CorrectionCounts,
    apply_corrections,
    merge_late_rows,
    reload_period,
    repair_intervals,
)
from tripledger.schedule import YEAR_2021
from tripledger.schemas import DELIVERY_SCHEMA
from tripledger.sources.trip_table import get_partition_days

APRIL_TRIP = raw_row("2021-04-10")


def test_merge_late_rows_is_idempotent(spark, warehouse, any_join):
    existing_rows = [raw_row(extra=None)] * 2
    warehouse.raw().append(create_df(spark, existing_rows))
    duplicate_row = resent_row("2021-05-01", extra=None)
    new_row = resent_row("2021-05-01", extra=None, tip_amount=3.0)
    wrong_month_row = resent_row("2021-05-01", file_month="2021-04")
    deliveries = create_df(
        spark, [duplicate_row, new_row, new_row, wrong_month_row], DELIVERY_SCHEMA
    )
    assert [merge_late_rows(warehouse, deliveries, YEAR_2021) for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(
        warehouse.raw().read(),
        create_df(spark, [*existing_rows, raw_row(extra=None, tip_amount=3.0)]),
    )


def test_corrections_upsert_latest_delivery_by_trip_key(spark, warehouse, any_join):
    unchanged_rows = [
        raw_row(vendor_id=None, total_amount=-15.8),
        raw_row(vendor_id=2),
        APRIL_TRIP,
        APRIL_TRIP,
    ]
    warehouse.raw().append(
        create_df(spark, [raw_row(vendor_id=None)] * 2 + unchanged_rows)
    )
    april_parts = warehouse.raw().parts_of_period("2021-04")
    tips = [
        ("2021-05-01", 3.0),
        ("2021-06-01", 4.0),
        ("2021-06-01", 4.0),
        ("2021-06-01", 5.0),
    ]
    corrections = [
        resent_row(delivered_at, vendorid=None, tip_amount=tip)
        for delivered_at, tip in tips
    ]
    deliveries = create_df(
        spark,
        corrections + [resent_row("2021-05-01", vendorid=n) for n in (2, 3)],
        DELIVERY_SCHEMA,
    )

    assert apply_corrections(warehouse, deliveries, YEAR_2021) == CorrectionCounts(
        replaced=1, added=1, unchanged=1
    )
    corrected_rows = [raw_row(vendor_id=None, tip_amount=tip) for tip in (4.0, 5.0)]
    assert_same_rows(
        warehouse.raw().read(),
        create_df(spark, [*unchanged_rows, *corrected_rows, raw_row(vendor_id=3)]),
    )
    assert warehouse.raw().parts_of_period("2021-04") == april_parts

    version = warehouse.raw().version
    assert apply_corrections(warehouse, deliveries, YEAR_2021) == CorrectionCounts(
        unchanged=3
    )
    assert warehouse.raw().version == version


@pytest.mark.parametrize("attached", [False, True])
def test_reload_overwrites_only_target_period(spark, warehouse, landing, attached):
    other_period_rows = [
        APRIL_TRIP,
        APRIL_TRIP,
        raw_row(trip_period=None),
        raw_row(trip_period="2021-03 "),
    ]
    existing_rows = [raw_row(vendor_id=1), raw_row(None), *other_period_rows]
    if attached:
        attach(warehouse, existing_rows)
    else:
        warehouse.raw().append(create_df(spark, existing_rows))
    april_parts = [
        part for part in warehouse.raw().parts if "load_period=2021-04" in part
    ]
    write_landing_files(landing, feed_row(vendorid=2), feed_row(vendorid=2))
    for _ in range(2):
        reload_period(warehouse, landing, "2021-03", YEAR_2021)
        assert_same_rows(
            warehouse.raw().read(),
            create_df(spark, [raw_row(vendor_id=2), *other_period_rows]),
        )
    assert set(april_parts) <= set(warehouse.raw().parts)
    assert_summaries_current(warehouse)


def test_reload_raises_on_missing_file_or_invalid_period(warehouse, landing):
    with pytest.raises(FileNotFoundError):
        reload_period(warehouse, landing, "2021-03", YEAR_2021)
    with pytest.raises(ValueError, match="not a yyyy-MM month"):
        reload_period(warehouse, landing, "2021-3", YEAR_2021)


def make_rows_per_minute(row_factory, day, count, **overrides):
    return [
        row_factory(f"2021-03-{day:02d} 23:{minute:02d}", **overrides)
        for minute in range(count)
    ]


def test_repair_backfills_missing_trips_and_removes_only_duplicates(
    spark, warehouse, landing
):
    incomplete = make_rows_per_minute(raw_row, 1, 8)
    partial_with_duplicates = make_rows_per_minute(raw_row, 2, 5) * 2
    with_late_rows = make_rows_per_minute(raw_row, 3, 13)
    missing_from_source = make_rows_per_minute(raw_row, 9, 1)
    corrected_rows = (
        make_rows_per_minute(raw_row, 4, 1, tip_amount=7.0)
        + make_rows_per_minute(raw_row, 4, 10)[1:]
    )
    unchanged_rows = [
        *with_late_rows,
        *missing_from_source,
        *corrected_rows,
        raw_row(None),
        raw_row(None),
    ]
    warehouse.raw().append(
        create_df(spark, incomplete + partial_with_duplicates + unchanged_rows)
    )
    write_landing_files(
        landing,
        *(
            row
            for day in (1, 2, 3, 4, 5)
            for row in make_rows_per_minute(feed_row, day, 10) * 2
        ),
    )
    assert repair_intervals(warehouse, landing, YEAR_2021) == [
        date(2021, 3, 1),
        date(2021, 3, 2),
    ]
    version = warehouse.raw().version
    assert (
        repair_intervals(warehouse, landing, YEAR_2021),
        warehouse.raw().version,
    ) == ([], version)
    assert_same_rows(
        warehouse.raw().read(),
        create_df(
            spark,
            make_rows_per_minute(raw_row, 1, 10)
            + make_rows_per_minute(raw_row, 2, 10)
            + unchanged_rows,
        ),
    )
    assert_summaries_current(warehouse)


def test_compaction_deduplicates_and_writes_one_partition_per_interval(
    spark, warehouse
):
    rows = [raw_row(), raw_row(store_and_fwd_flag="n"), raw_row(None)]
    for _ in range(2):
        warehouse.raw().append(create_df(spark, rows))
    snapshot_df = warehouse.raw().read()
    assert_same_rows(
        compact_raw(warehouse), [(at("2021-03-01 23:00"), 4, 2), (None, 2, 1)]
    )
    assert_same_rows(warehouse.raw().read(), create_df(spark, rows))
    assert (len(warehouse.raw().parts), snapshot_df.count()) == (2, 6)


def test_compaction_partitions_intervals_from_any_year(warehouse):
    attach(
        warehouse, map(raw_row, ["0900-01-02", "1965-05-05 23:30", "2150-01-01", None])
    )
    compact_raw(warehouse)
    days = {date(900, 1, 1), date(1965, 5, 5), date(2149, 12, 31), None}
    assert get_partition_days(warehouse.raw().parts) == days
    assert [warehouse.raw().read_days({day}).count() for day in days] == [1] * 4
