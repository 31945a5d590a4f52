"""Data quality rules for identifying invalid trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.times import hours
from tripledger.operators.joins import broadcast_if_small
from tripledger.schemas import DROPOFF, PICKUP

MAX_HOURS = 24
MAX_MILES = 200
MAX_FARE = 1000


def _validation_rules() -> dict[str, Column]:
    """Map each quarantine reason to the condition a valid row must satisfy. Null and NaN values always fail."""
    return {
        "bad_time": (F.col(DROPOFF) - F.col(PICKUP)).between(
            hours(0), hours(MAX_HOURS)
        ),
        "bad_distance": F.col("trip_distance").between(0, MAX_MILES),
        "bad_fare": F.col("fare_amount").between(0, MAX_FARE),
        "unknown_zone": F.col("known_pickup").isNotNull()
        & F.col("known_dropoff").isNotNull(),
    }


def with_quarantine_reasons(source: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the rules a row violates, or an empty string if it is valid."""
    zone_ids = broadcast_if_small(zones.select("location_id"))
    with_zones = source.join(
        zone_ids.toDF("known_pickup"),
        F.col("pulocationid") == F.col("known_pickup"),
        "left",
    ).join(
        zone_ids.toDF("known_dropoff"),
        F.col("dolocationid") == F.col("known_dropoff"),
        "left",
    )
    violations = [
        F.when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in _validation_rules().items()
    ]
    return with_zones.select(
        *source.columns, F.concat_ws(",", *violations).alias("reasons")
    )


def count_by_rule(quarantined: DataFrame) -> DataFrame:
    """Count quarantined rows by file month and rule. A row is counted under every rule it violates."""
    violations = quarantined.select(
        "file_month", F.explode(F.split("reasons", ",")).alias("rule")
    )
    return violations.groupBy("file_month", "rule").agg(F.count("*").alias("row_count"))
