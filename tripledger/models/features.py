"""Binned trip features with bounded cardinality."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.measures import is_plausible_distance, pickup_date
from tripledger.schemas import PICKUP


def traffic_hour() -> Column:
    """Return the pickup hour: 0 to 23 on weekdays and 24 to 47 on weekends, which have no rush hours."""
    return F.hour(PICKUP) + F.when(F.weekday(pickup_date()) >= 5, 24).otherwise(0)


def distance_band(steps: int) -> Column:
    """Bin the distance on a log scale with ``steps`` bands per doubling. Implausible distances yield null."""
    return F.when(
        is_plausible_distance(), F.floor(F.log2(1 + F.col("trip_distance")) * steps)
    )
