"""Derived per-trip measures used by the summaries and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.times import load_day, minutes_between
from tripledger.schemas import DROPOFF, PICKUP

# Bounds for a plausible trip. Models train only on trips within them; summaries include every trip.
MIN_RIDE_MINUTES, MAX_RIDE_MINUTES = 1, 180
MAX_RIDE_MILES = 100


def pickup_date() -> Column:
    return F.col(PICKUP).cast("date")


def pickup_load_day() -> Column:
    return load_day(F.col(PICKUP))


def duration_minutes() -> Column:
    """Return the minutes from pickup to dropoff. Faulty meters can produce zero or negative values."""
    return minutes_between(F.col(PICKUP), F.col(DROPOFF))


def positive_flag(column_name: str) -> Column:
    """Return 1 if the column is positive, otherwise 0 (including for null)."""
    return F.when(F.col(column_name) > 0, 1).otherwise(0)


def surcharges() -> Column:
    """Return the sum of the improvement and congestion surcharges, or null if either is null."""
    return F.col("improvement_surcharge") + F.col("congestion_surcharge")


def is_plausible_duration(minutes: Column) -> Column:
    return minutes.between(MIN_RIDE_MINUTES, MAX_RIDE_MINUTES)


def is_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_RIDE_MILES)
