"""Exact medians and other order statistics for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null, any_of

# A bucket's relative width is about 0.8%. The full range of doubles needs fewer than 200,000 buckets.
_BUCKETS_PER_LOG_UNIT = 128
_MAX_LOG = 710


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``."""
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_MAX_LOG))
    return F.zeroifnull(F.floor(F.signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT))


def values_at_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the value at each named position in ascending order.

    Positions are 1-based and may depend on ``group_size``. Rows with a null key or value are excluded.

    To avoid sorting an entire group, equal values are counted before the shuffle, a fine-grained histogram
    locates the bucket containing each position, and only the distinct values in those buckets are sorted.
    """
    counts = (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    counts = counts.withColumn("band", _log_bucket(F.col(value_col)))

    group_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "band").agg(F.sum("copies").alias("band_size"))
    histogram = histogram.withColumns(
        {
            "group_size": F.sum("band_size").over(group_window),
            "before": F.sum("band_size").over(group_window.orderBy("band"))
            - F.col("band_size"),
        }
    )
    target_buckets = histogram.filter(
        any_of(
            (position - F.col("before")).between(1, F.col("band_size"))
            for position in positions.values()
        )
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    candidates = counts.join(target_buckets, [*keys, "band"]).withColumn(
        "reached", F.col("before") + F.sum("copies").over(bucket_window)
    )
    aggs = [
        F.min(F.when(F.col("reached") >= pos, F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return candidates.groupBy(*keys, "group_size").agg(*aggs)
