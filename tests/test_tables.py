"""Table commits are atomic, and conflicting concurrent writes are rejected."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import arrow_table, at, attach, create_df, raw_row, values, write_file
from tripledger.schedule import Interval, Schedule
from tripledger.schemas import LONG, PICKUP, RAW_SCHEMA, schema_of
from tripledger.scratch import create_scratch_dir, get_shared_dir
from tripledger.sources.load_log import LoadLog
from tripledger.sources.tables import ConcurrentWriteError, MissingTableError, Table

ID_SCHEMA = schema_of(id=LONG)


def test_table_is_created_only_if_missing(spark, warehouse):
    warehouse.table("numbers").create(ID_SCHEMA)
    assert warehouse.table("numbers").read().collect() == []
    warehouse.table("numbers").append(spark.range(2))
    warehouse.table("numbers").create(RAW_SCHEMA)
    assert values(warehouse.table("numbers").read(), "id") == [0, 1]


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = warehouse.table("numbers").read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])


def test_table_opens_at_latest_version(warehouse):
    table = warehouse.table("numbers")
    table.create(ID_SCHEMA)
    for version in range(2, 20):
        table.commit([], {"at": version})
        reopened = warehouse.table("numbers")
        assert (reopened.version, reopened.notes) == (version, {"at": version})


def test_failed_write_commits_no_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    fail_on_last_row = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(spark.range(100).select(fail_on_last_row.alias("id")))
    assert values(warehouse.table("numbers").read(), "id") == [0]
    assert len(table.unused_folders()) == 1


def test_concurrent_write_fails_and_leaves_table_unchanged(spark, warehouse):
    first_writer = warehouse.raw()
    second_writer = warehouse.raw()
    first_writer.append(create_df(spark, [raw_row(vendor_id=1)]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(create_df(spark, [raw_row(vendor_id=2)]))
    assert values(warehouse.raw().read(), "vendor_id") == [1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="holds struct"):
        warehouse.raw().append(spark.range(1))


def test_drop_deletes_only_files_written_by_current_run(spark, warehouse, tmp_path):
    attached_path = tmp_path / "elsewhere.parquet"
    write_file(attached_path, arrow_table([{"id": 7}], ID_SCHEMA))
    warehouse.table("numbers").attach(str(attached_path))
    (previous_part,) = warehouse.table("numbers").append(spark.range(1))
    table = warehouse.table("numbers")
    (current_part,) = table.append(spark.range(1))
    table.drop()
    table.drop()
    assert [
        path.exists()
        for path in (
            attached_path,
            Path(table.path, previous_part),
            Path(table.path, current_part),
        )
    ] == [1, 1, 0]
    with pytest.raises(MissingTableError):
        warehouse.table("numbers").read()


def test_read_interval_prunes_other_partitions(spark, warehouse):
    raw = warehouse.raw()
    raw.append(
        create_df(
            spark,
            map(raw_row, ["2021-03-01 22:59", "2021-03-01 23:00", "2021-03-02 23:00"]),
        )
    )
    trips = raw.read_interval(Interval.starting_on(date(2021, 3, 1)))
    assert [Path(file).parent.name for file in trips.inputFiles()] == [
        "load_day=2021-03-01"
    ]
    assert values(trips, PICKUP) == [at("2021-03-01 23:00")]


def test_interval_with_any_appended_or_attached_pickup_counts_as_loaded(
    spark, warehouse, tmp_path
):
    write_file(
        tmp_path / "earlier.parquet",
        arrow_table([raw_row("2021-03-02 10:00"), raw_row(None)], RAW_SCHEMA),
    )
    raw = warehouse.raw()
    raw.attach(str(tmp_path / "earlier.parquet"))
    raw.attach(str(tmp_path / "earlier.parquet"))
    raw.append(create_df(spark, [raw_row("2021-03-04 10:00", trip_period=None)]))
    assert raw.read().count() == 3
    assert raw.empty_days(Schedule(date(2021, 3, 1), date(2021, 3, 4))) == {
        date(2021, 3, 2),
        date(2021, 3, 4),
    }


def test_replaced_partitions_of_attached_data_are_tracked_in_parquet(spark, warehouse):
    retained_row = raw_row("2021-03-09")
    part = attach(
        warehouse,
        [raw_row("2021-03-02"), raw_row(None), raw_row("2021-04-10"), retained_row],
    )
    raw = warehouse.raw()
    raw.replace_period("2021-04", create_df(spark, []))
    raw.replace_days({date(2021, 3, 1), None}, create_df(spark, []))
    assert raw.changes_since(raw.version - 1) == {("*", date(2021, 3, 1)), ("*", None)}
    assert raw.changes_since(raw.version - 2) is None
    tombstone_dir = f"{raw.path}/{raw.notes['replaced'][part]}"
    assert_same_rows(
        spark.read.parquet(tombstone_dir),
        [("2021-04", None), ("*", date(2021, 3, 1)), ("*", None)],
    )
    assert tombstone_dir not in raw.unused_folders()
    assert_same_rows(warehouse.raw().read(), create_df(spark, [retained_row]))


def test_replaced_days_in_legacy_manifest_stay_excluded(spark, warehouse):
    rows = [raw_row("2021-03-02"), raw_row(None), raw_row("2021-03-09")]
    part = attach(warehouse, rows)
    raw = warehouse.raw()
    raw.commit(raw.parts, {"replaced_days": {part: ["2021-03-01"]}})
    assert_same_rows(raw.read(), create_df(spark, rows[1:]))
    raw.replace_days({None}, create_df(spark, []))
    assert_same_rows(raw.read(), create_df(spark, rows[2:]))


def test_load_log_recovers_from_failure_between_raw_and_log_commits(
    spark, warehouse, stop_at_commit
):
    with stop_at_commit("counts"), pytest.raises(InterruptedError):
        log = LoadLog(warehouse, "counts", ID_SCHEMA)
        log.load(
            create_df(spark, [raw_row()] * 3),
            lambda trips: trips.agg(F.count("*").alias("id")),
            {"batch": 4},
        )
    assert Table(spark, log.table.path).read().isEmpty()
    reopened = LoadLog(warehouse, "counts", ID_SCHEMA)
    assert (reopened.raw.read().count(), values(reopened.table.read(), "id")) == (
        3,
        [3],
    )
    assert reopened.table.notes == {"batch": 4}


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
