"""Readers for a data directory, which has one Parquet file or directory, ``NAME.parquet``, per input table.

A landing zone or warehouse can be used as the data directory without copying its source trips or raw table, so
audits, reports and models can also run on live data.
"""

from pyspark.sql import DataFrame, SparkSession

from tripledger.files import HadoopFileSystem
from tripledger.schemas import RAW_SCHEMA
from tripledger.sources.landing import LandingZone
from tripledger.sources.trip_table import TripTable
from tripledger.sources.warehouse import RAW_TABLE


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def get_table_glob(data_dir: str, table_name: str) -> str:
    """Return the table path as a glob, which a streaming file source accepts for both files and directories."""
    return f"{data_dir}/{{{table_name}}}.parquet"


def source_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the monthly files, with a ``file_month`` column."""
    path = get_table_path(data_dir, "source_trips")
    return (
        spark.read.parquet(path)
        if HadoopFileSystem(spark, path).exists(path)
        else LandingZone(spark, data_dir).read_all()
    )


def resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read redeliveries of the monthly files, with ``file_month`` and ``delivered_at`` columns."""
    return spark.read.parquet(get_table_path(data_dir, "resent_trips"))


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table written by previous loads, including archived trips."""
    path = get_table_path(data_dir, RAW_TABLE)
    if HadoopFileSystem(spark, path).exists(path):
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    return TripTable(spark, f"{data_dir}/{RAW_TABLE}").read_with_archive()


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load run requests, whose arguments are stored as strings."""
    return spark.read.parquet(get_table_path(data_dir, "load_runs"))


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi zone lookup table, which has one row per ``location_id``."""
    return spark.read.parquet(get_table_path(data_dir, "taxi_zones"))
