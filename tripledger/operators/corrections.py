"""Match redelivered trips to the stored rows they correct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.joins import broadcast_if_small
from tripledger.operators.row_sets import count_copies
from tripledger.schedule import storage_partition_day
from tripledger.schemas import DROPOFF, PICKUP, RAW_COLUMNS, ROUTE
from tripledger.scratch import checkpointed

_TRIP_ID_COLUMNS = ("vendor_id", PICKUP, DROPOFF, *ROUTE)


def _trip_key() -> dict[str, Column]:
    """Build the key that identifies a trip across deliveries. The sign of the total distinguishes reversals."""
    key_cols = {f"key_{name}": F.col(name) for name in _TRIP_ID_COLUMNS}
    return key_cols | {"key_is_reversal": (F.col("total_amount") < 0).eqNullSafe(True)}


def trip_key_columns() -> list[Column]:
    """Return the grouping columns that produce one row per trip."""
    return [expr.alias(name) for name, expr in _trip_key().items()]


def trip_join_condition() -> list[Column]:
    """Return the null-safe join condition between trip rows and a table of trip keys."""
    return [expr.eqNullSafe(F.col(name)) for name, expr in _trip_key().items()]


def latest_deliveries(corrections: DataFrame) -> DataFrame:
    """Return each trip key with its ``latest`` delivery time, checkpointed and broadcast if small enough."""
    latest = corrections.groupBy(*trip_key_columns()).agg(
        F.max("delivered_at").alias("latest")
    )
    return broadcast_if_small(checkpointed(latest))


def latest_versions(corrections: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the distinct rows from each trip's latest delivery.

    Uses a join instead of a window so that a skewed key can be split across tasks.
    """
    is_latest = [*trip_join_condition(), F.col("delivered_at") == F.col("latest")]
    return (
        corrections.join(latest, is_latest, "left_semi").select(*RAW_COLUMNS).distinct()
    )


def count_outcomes(
    incoming: DataFrame, stored: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the number of ``trips`` and their ``load_days`` per ``outcome``: 'added', 'replaced' or 'unchanged'."""
    row_counts = count_copies(
        incoming, stored.join(latest, trip_join_condition(), "left_semi")
    )
    outcome = (
        F.when(F.sum("stored_copies") == 0, "added")
        .when(F.bool_or(F.col("offered_copies") != F.col("stored_copies")), "replaced")
        .otherwise("unchanged")
    )
    trip_outcomes = row_counts.groupBy(*trip_key_columns()).agg(
        outcome.alias("outcome")
    )
    by_day = trip_outcomes.groupBy(
        "outcome", storage_partition_day(F.col(f"key_{PICKUP}")).alias("load_day")
    ).count()
    return by_day.groupBy("outcome").agg(
        F.sum("count").alias("trips"), F.collect_list("load_day").alias("load_days")
    )
