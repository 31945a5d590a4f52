"""Run each load job on a data directory in a sandbox and return its output table."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.admission import LOSSLESS_RULES
from tripledger.operators.conform import align_schema, conform
from tripledger.operators.summaries import DAILY, MONTHLY, Grain
from tripledger.plans import restate
from tripledger.plans.archive import archive_trips, summarize_archive_status
from tripledger.plans.compaction import compact_raw
from tripledger.plans.history import extend_history
from tripledger.plans.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    quarantine_bad_trips,
)
from tripledger.plans.replay import replay_requests
from tripledger.schedule import YEAR_2021, Interval, month_of
from tripledger.schemas import DOUBLE, INT, LONG, RAW_SCHEMA, TEXT, schema_of
from tripledger.session import create_local_dataframe
from tripledger.sources import datasets, sandbox
from tripledger.sources.warehouse import RAW_TABLE

# The data directory's last run stopped after staging its interval; the next run is due a day later.
STAGED_DAY = date(2021, 10, 14)
NEXT_RUN_DAY = date(2021, 10, 15)
REPUBLISHED_PERIOD = "2021-03"
ARCHIVE_CUTOFF = datetime(2021, 6, 30, 23)
MANUAL_RUNS = (
    (
        date(2021, 10, 29),
        Interval(datetime(2021, 10, 29, 6), datetime(2021, 11, 2, 18, 30)),
    ),
    (date(2021, 11, 1), Interval(datetime(2021, 10, 30), datetime(2021, 11, 4))),
    (date(2022, 1, 1), Interval.starting_on(date(2022, 1, 1))),
)
_RUN_REPORT = schema_of(
    run_number=INT,
    outcome=TEXT,
    staged_rows=LONG,
    present_rows=LONG,
    raw_rows=LONG,
    raw_fares=DOUBLE,
)


def run_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all run requests and return the run log."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    landing = sandbox.create_populated_landing_zone(spark, data_dir)
    return replay_requests(warehouse, landing, datasets.load_runs(spark, data_dir))


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the monthly files and later deliveries to the raw schema, tagging each row with its ``origin``."""
    source = conform(align_schema(datasets.source_trips(spark, data_dir))).withColumn(
        "origin", F.lit("source")
    )
    resent = conform(align_schema(datasets.resent_trips(spark, data_dir))).withColumn(
        "origin", F.lit("resent")
    )
    return source.unionByName(resent)


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving rows that are not already stored and return the raw table."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    restate.merge_late_rows(
        warehouse, datasets.resent_trips(spark, data_dir), YEAR_2021
    )
    return warehouse.raw().read()


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each resent trip and return the raw table."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    restate.apply_corrections(
        warehouse, datasets.resent_trips(spark, data_dir), YEAR_2021
    )
    return warehouse.raw().read()


def reload_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one period from its republished file and return the raw table."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    landing = sandbox.create_populated_landing_zone(spark, data_dir, REPUBLISHED_PERIOD)
    restate.reload_period(warehouse, landing, REPUBLISHED_PERIOD, YEAR_2021)
    return warehouse.raw().read()


def repair_misloaded_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded intervals, backfill their missing trips and return the raw table."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    restate.repair_intervals(
        warehouse, sandbox.create_populated_landing_zone(spark, data_dir), YEAR_2021
    )
    return warehouse.raw().read()


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip across the later deliveries, with its validity range."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    return extend_history(
        warehouse, datasets.resent_trips(spark, data_dir), YEAR_2021
    ).read()


def compact_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table and return each interval's row count before and after."""
    return compact_raw(sandbox.create_loaded_warehouse(spark, data_dir))


def validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all source rows and return the quarantine table."""
    warehouse = sandbox.create_empty_warehouse(spark)
    quarantine_bad_trips(
        warehouse,
        datasets.source_trips(spark, data_dir),
        datasets.taxi_zones(spark, data_dir),
    )
    return warehouse.table(QUARANTINE_TABLE).read()
