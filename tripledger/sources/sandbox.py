"""A throwaway warehouse and landing folder, for running jobs on a data folder without changing it."""

from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tripledger.scratch import create_scratch_dir
from tripledger.sources import datasets
from tripledger.sources.database import Database
from tripledger.sources.landing import LandingZone
from tripledger.sources.warehouse import Warehouse

JDBC_URL_CONFIG_KEY = "spark.tripledger.sandbox.jdbcUrl"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the raw table in ``data_dir``, which is attached without copying."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw().attach(datasets.get_table_path(data_dir, "raw_trip_data"))
    return warehouse


def create_warehouse_with_staging(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a loaded warehouse and attach the staging table from the incomplete run in ``data_dir``."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    warehouse.staging().attach(datasets.get_table_path(data_dir, "staged_trips"))
    return warehouse


def create_empty_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, create_scratch_dir(spark, "landing"))


def create_populated_landing_zone(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> LandingZone:
    """Create a landing zone with the source trips in ``data_dir`` as monthly files, optionally for one ``month``."""
    source_df = datasets.source_trips(spark, data_dir)
    landing_zone = create_empty_landing_zone(spark)
    landing_zone.publish(
        source_df.filter(source_df.file_month == month) if month else source_df
    )
    return landing_zone


def database(spark: SparkSession) -> Database:
    """Return the configured sandbox database, falling back to a new embedded Derby database in local mode.

    Embedded Derby ships with Spark and doesn't listen on a port, so executors in other processes can't connect.
    """
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        return Database(spark, url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that every executor can reach"
        )
    db_dir = urlparse(create_scratch_dir(spark, "database")).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    return Database(spark, f"jdbc:derby:{db_dir}/trips;create=true")
