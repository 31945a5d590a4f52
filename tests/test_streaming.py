"""Streams produce the same tables regardless of micro-batch boundaries or where they are interrupted."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    arrow_table,
    at,
    feed_row,
    create_df,
    resent_row,
    values,
    write_file,
)
from tripledger.schedule import YEAR_2021, Schedule
from tripledger.schemas import DELIVERY_SCHEMA, SOURCE_SCHEMA
from tripledger.sources.datasets import get_table_path, taxi_zones
from tripledger.streaming import loads, queries_sql, runner, totals
from tripledger.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_thirds(data_dir, table_name):
    table = pq.read_table(get_table_path(data_dir, table_name))
    return [table.take(list(range(offset, len(table), 3))) for offset in range(3)]


def deliveries(data_dir):
    table = pq.read_table(get_table_path(data_dir, "resent_trips"))
    return [
        table.filter(pc.equal(table["delivered_at"], timestamp))
        for timestamp in table["delivered_at"].unique().sort()
    ]


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def follow_with_a_stop(inbox, stop_at_commit):
    """Return a helper that streams three files, failing just before the table commit for the second, then restarting."""

    def run(start_stream, files, table_name):
        write_file(f"{inbox}/0.parquet", files[0])
        start_stream().awaitTermination()
        write_file(f"{inbox}/1.parquet", files[1])
        with stop_at_commit(table_name), pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            start_stream().awaitTermination()
        write_file(f"{inbox}/2.parquet", files[2])
        start_stream().awaitTermination()

    return run


def test_control_totals_stream_recovers_after_failure(
    warehouse, inbox, awkward_data, follow_with_a_stop
):
    files = split_into_thirds(awkward_data, "source_trips")
    table_name = totals.CONTROL_TOTALS_TABLE
    follow_with_a_stop(
        lambda: totals.start_control_totals_stream(warehouse, inbox), files, table_name
    )
    assert_matches_sql(
        warehouse.table(table_name).read(),
        queries_sql.STREAM_INTERVAL_TOTALS,
        awkward_data,
    )


def test_borough_demand_stream_recovers_after_failure(
    spark, warehouse, inbox, awkward_data, follow_with_a_stop
):
    files = split_into_thirds(awkward_data, "source_trips")
    table_name = totals.BOROUGH_DEMAND_TABLE
    zones = taxi_zones(spark, awkward_data)
    follow_with_a_stop(
        lambda: totals.start_borough_demand_stream(warehouse, inbox, zones),
        files,
        table_name,
    )
    assert_matches_sql(
        warehouse.table(table_name).read(),
        queries_sql.STREAM_BOROUGH_DEMAND,
        awkward_data,
    )


def test_distinct_trips_stream_recovers_after_failure(
    warehouse, inbox, awkward_data, follow_with_a_stop
):
    files = split_into_thirds(awkward_data, "resent_trips")
    table_name = loads.DISTINCT_TRIPS_TABLE
    follow_with_a_stop(
        lambda: loads.start_distinct_trips_stream(warehouse, inbox), files, table_name
    )
    assert_matches_sql(
        warehouse.table(table_name).read(),
        queries_sql.STREAM_DISTINCT_TRIPS,
        awkward_data,
    )


@pytest.mark.parametrize("stopped_at", ["raw_trip_data", loads.DELIVERY_LOG_TABLE])
def test_first_delivery_wins_across_restart(
    warehouse, inbox, awkward_data, follow_with_a_stop, stopped_at
):
    files = deliveries(awkward_data)
    follow_with_a_stop(
        lambda: loads.start_deliveries_stream(warehouse, inbox, YEAR_2021),
        files,
        stopped_at,
    )
    log = warehouse.table(loads.DELIVERY_LOG_TABLE).read()
    assert_matches_sql(log, queries_sql.STREAM_FIRST_DELIVERY_WINS, awkward_data)
    assert warehouse.raw().read().count() == sum(values(log, "inserted_rows"))


@pytest.mark.parametrize("files_per_batch", [1, 2, None, "stopped"])
def test_multi_file_first_delivery_is_loaded_in_full(
    warehouse, inbox, follow_with_a_stop, files_per_batch
):
    def start_stream(batch_size=None):
        return loads.start_deliveries_stream(
            warehouse, inbox, YEAR_2021, TriggerConfig(files_per_batch=batch_size)
        )

    rows_by_file = [
        [resent_row("2021-05-01", vendorid=vendor) for vendor in (1, unique_vendor)]
        for unique_vendor in (2, 3, 4)
    ]
    rows_by_file[2].append(resent_row("2021-06-01", vendorid=5))
    files = [arrow_table(rows, DELIVERY_SCHEMA) for rows in rows_by_file]
    if files_per_batch == "stopped":
        follow_with_a_stop(start_stream, files, loads.DELIVERY_LOG_TABLE)
    else:
        for file_index, file in enumerate(files):
            write_file(f"{inbox}/{file_index}.parquet", file)
        start_stream(files_per_batch).awaitTermination()
    assert values(warehouse.raw().read(), "vendor_id") == [1, 2, 3, 4]
    assert_same_rows(
        warehouse.read(loads.DELIVERY_LOG_TABLE),
        [(at("2021-03-01 23:00"), at("2021-05-01"), 4, 1)],
    )


def test_running_totals_retain_only_latest_snapshots(
    warehouse, inbox, awkward_data, monkeypatch
):
    monkeypatch.setattr(runner, "KEPT_COPIES", 2)
    for file_index, file in enumerate(split_into_thirds(awkward_data, "source_trips")):
        write_file(f"{inbox}/{file_index}.parquet", file)
    totals.start_control_totals_stream(
        warehouse, inbox, ONE_FILE_PER_BATCH
    ).awaitTermination()
    table = warehouse.table(totals.CONTROL_TOTALS_TABLE)
    assert (table.version, len(table.unused_folders())) == (3, 1)


def test_running_stream_waits_for_first_file(warehouse, landing):
    march_schedule = Schedule(date(2021, 3, 1), date(2021, 3, 31))
    stream = loads.start_landing_stream(
        warehouse, landing, march_schedule, pace=TriggerConfig(every="200 milliseconds")
    )
    try:
        stream.processAllAvailable()
        landing.publish(create_df(warehouse.spark, [feed_row()], SOURCE_SCHEMA))
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert warehouse.raw().read().count() == 1
