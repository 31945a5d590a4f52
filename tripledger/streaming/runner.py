"""Helpers for reading file streams and processing their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripledger.session import setting
from tripledger.sources.warehouse import Warehouse

# By default, Spark ignores files modified more than a week before the newest file.
_ANY_FILE_AGE = "36500d"

# Running totals are keyed by time period, so their state stays small regardless of trip volume.
_MAX_STATE_PARTITIONS = 16

# Snapshot retention: readers of running totals have this many batches to finish before their files are deleted.
KEPT_COPIES = 20


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    Attributes:
        every: The processing-time trigger interval, such as '1 minute'. By default the stream processes all
            available files and stops.
        files_per_batch: The maximum number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


UNTIL_CAUGHT_UP = TriggerConfig()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    pace: TriggerConfig,
    file_format: str = "parquet",
) -> DataFrame:
    """Create a streaming DataFrame from the files at ``path``, a directory or glob pattern."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", _ANY_FILE_AGE)
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.load(path)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that stores its checkpoint in the warehouse, alongside its output tables.

    Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.path}/streams/{name}"
    ).start()


def start_table_overwrite_stream(
    totals: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """After each batch, apply ``transform`` to the running ``totals`` and overwrite the table with the result.

    No watermark is set, so late rows are still counted and far-future timestamps can't cause rows to be dropped.
    """
    target_table = warehouse.table(table)

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        # Sorting reads its input twice, so cache the batch to avoid updating the state twice.
        try:
            target_table.replace(transform(batch_df.persist()), kept_copies=KEPT_COPIES)
        finally:
            batch_df.unpersist()

    num_partitions = min(
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_STATE_PARTITIONS,
    )
    with setting(warehouse.spark, "spark.sql.shuffle.partitions", num_partitions):
        return start(
            totals, overwrite_table, warehouse, table, pace, output_mode="complete"
        )
