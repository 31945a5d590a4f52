"""Partition sizing for jobs that group entire tables by all columns."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.scratch import checkpointed
from tripledger.session import setting

# A trip takes about 20 bytes on disk, and over ten times that as an aggregation key.
TASK_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _task_bytes(spark: SparkSession, key: str) -> int:
    return min(
        TASK_BYTES,
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        ),
    )


def materialize_in_small_partitions(result: DataFrame, *tables: DataFrame) -> DataFrame:
    """Materialize a ``result`` that groups ``tables`` by all columns, scaling partition count rather than size.

    Nearly every trip is its own group, so a task holds its entire input in memory, before and after the shuffle.
    Spark sizes partitions at execution time, so the result is checkpointed to shared storage here. Parquet
    row groups are never split, and smaller partition sizes configured on the session are preserved.
    """
    spark = result.sparkSession
    with (
        setting(
            spark,
            _MAX_PARTITION_BYTES_KEY,
            _task_bytes(spark, _MAX_PARTITION_BYTES_KEY),
        ),
        setting(
            spark,
            _ADVISORY_PARTITION_SIZE_KEY,
            _task_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY),
        ),
    ):
        num_scan_tasks = sum(table.select().rdd.getNumPartitions() for table in tables)
        with setting(
            spark,
            _SHUFFLE_PARTITIONS_KEY,
            max(num_scan_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
        ):
            return checkpointed(result)
