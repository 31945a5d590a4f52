"""Helpers for creating a Spark session and submitting jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Only nanosAsLong affects what a job can read. Other settings, including time zone and ANSI mode, don't affect results.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Detect data skew at any partition count, and split skewed partitions in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Without this, Spark rejects monthly files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Streaming queries build and run the same plans for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with adaptive query execution and skew handling. Resource sizing uses the cluster defaults."""
    return (
        SparkSession.builder.appName("tripledger")
        .config(map=DEFAULT_SPARK_CONFIG | dict(overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of control data, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
