"""Compact and deduplicate the raw table after many appends and duplicate loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_load_day
from tripledger.functions.times import interval_start
from tripledger.sources.trip_table import exclude_archived_parts
from tripledger.sources.warehouse import Warehouse


def compact_raw(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the raw table and rewrite it into well-sized files, partitioned by load interval.

    Readers see the old table until the new one is complete. Returns ``rows_before`` and ``rows_after`` for
    each ``interval_start``, counted from the two stored versions. The archive is not modified.
    """
    raw = warehouse.raw()
    before = raw.read()
    raw.swap(exclude_archived_parts(raw.parts), before.distinct())
    both_versions = before.withColumn("is_new", F.lit(False)).unionByName(
        raw.read().withColumn("is_new", F.lit(True))
    )
    counts = both_versions.groupBy(pickup_load_day().alias("load_day")).agg(
        F.count_if(~F.col("is_new")).alias("rows_before"),
        F.count_if(F.col("is_new")).alias("rows_after"),
    )
    return counts.select(
        interval_start(F.col("load_day")).alias("interval_start"),
        "rows_before",
        "rows_after",
    )
