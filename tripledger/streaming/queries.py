"""Queries that run each streaming job on a data directory in a sandbox and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.summaries import DAILY
from tripledger.schedule import YEAR_2021
from tripledger.sources import sandbox
from tripledger.sources.datasets import get_table_glob, taxi_zones
from tripledger.streaming import loads, totals


def stream_insert_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after loading its empty intervals from all monthly files."""
    warehouse = sandbox.create_loaded_warehouse(spark, data_dir)
    loads.start_landing_stream(
        warehouse, sandbox.create_populated_landing_zone(spark, data_dir), YEAR_2021
    ).awaitTermination()
    return warehouse.raw().read()


def stream_first_delivery_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of each interval's accepted redelivery and the number of rows rejected from the others."""
    warehouse = sandbox.create_empty_warehouse(spark)
    loads.start_deliveries_stream(
        warehouse, get_table_glob(data_dir, "resent_trips"), YEAR_2021
    ).awaitTermination()
    return warehouse.table(loads.DELIVERY_LOG_TABLE).read()


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips from all redeliveries."""
    warehouse = sandbox.create_empty_warehouse(spark)
    loads.start_distinct_trips_stream(
        warehouse, get_table_glob(data_dir, "resent_trips")
    ).awaitTermination()
    return warehouse.trips(loads.DISTINCT_TRIPS_TABLE).read()


def stream_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after streaming all raw trips."""
    warehouse = sandbox.create_empty_warehouse(spark)
    totals.start_summary_stream(
        warehouse, get_table_glob(data_dir, "raw_trip_data"), DAILY
    ).awaitTermination()
    return warehouse.summary(DAILY).read()


def stream_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load interval's control totals after streaming all source trips."""
    warehouse = sandbox.create_empty_warehouse(spark)
    totals.start_control_totals_stream(
        warehouse, get_table_glob(data_dir, "source_trips")
    ).awaitTermination()
    return warehouse.table(totals.CONTROL_TOTALS_TABLE).read()


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's rolling three-hour demand after streaming all source trips."""
    warehouse = sandbox.create_empty_warehouse(spark)
    zones = taxi_zones(spark, data_dir)
    totals.start_borough_demand_stream(
        warehouse, get_table_glob(data_dir, "source_trips"), zones
    ).awaitTermination()
    return warehouse.table(totals.BOROUGH_DEMAND_TABLE).read()
