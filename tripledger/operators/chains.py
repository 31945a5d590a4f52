"""Gap-based sessionization for keys with too many events for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.times import seconds


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    keep: Column,
) -> DataFrame:
    """Group each key's events into maximal sessions with at most ``gap_seconds`` between consecutive events.

    Returns ``keys``, ``first``, ``last`` and ``row_count`` for the sessions that satisfy ``keep``.

    ``session_window`` would sort all events of a key in one task. Instead, events are pre-aggregated into
    gap-sized tumbling windows before the shuffle and the windows are merged within each date. Only sessions
    near midnight, at most two per date, are then merged across the whole key.
    """
    gap = seconds(gap_seconds)
    buckets = events.groupBy(*keys, F.window(time_col, f"{gap_seconds} seconds")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("row_count"),
    )
    daily_sessions = _merge_partial_sessions(
        buckets.withColumn("scope", F.col("first").cast("date")), keys, gap
    )
    is_complete = (F.col("first") - gap).cast("date") == (F.col("last") + gap).cast(
        "date"
    )
    # A complete session gets its own scope, so the second merge leaves it unchanged.
    candidates = daily_sessions.filter(keep | ~is_complete).withColumn(
        "scope", F.when(is_complete, F.col("first"))
    )
    return _merge_partial_sessions(candidates, keys, gap).filter(keep)


def _merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: Column
) -> DataFrame:
    """Merge partial sessions within each key and ``scope``, keeping each session's last row with the totals."""
    ordered_window = Window.partitionBy(*keys, "scope").orderBy("first")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = partial_sessions.withColumns(
        {
            "starts_chain": ~(
                F.col("first") <= F.lag("last").over(ordered_window) + gap
            ).eqNullSafe(True),
            "ends_chain": ~(
                F.lead("first").over(ordered_window) <= F.col("last") + gap
            ).eqNullSafe(True),
            "rows_so_far": F.sum("row_count").over(running_window),
        }
    )

    def value_at_session_start(monotonic_col: Column) -> Column:
        return F.max(F.when(F.col("starts_chain"), monotonic_col)).over(running_window)

    row_count = F.col("rows_so_far") - value_at_session_start(
        F.col("rows_so_far") - F.col("row_count")
    )
    sessions = flagged.withColumns(
        {"first": value_at_session_start(F.col("first")), "row_count": row_count}
    )
    return sessions.filter("ends_chain").select(*keys, "first", "last", "row_count")
