"""Estimate each period's meter tariff from observed fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import (
    is_plausible_distance,
    is_plausible_duration,
    duration_minutes,
)

STANDARD_RATE = 1
MIN_FARE, MAX_FARE = 1, 500
MIN_TRIPS = 30

# Relative spreads below this are floating-point noise: the column is constant or collinear with the other one.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each period's base fare, price per mile and price per minute by least squares on standard-rate trips.

    All periods are fitted in one aggregation, since the solution needs only means and covariances. Periods
    with too few trips, or where distance and duration are collinear, are omitted.
    """
    valid_trips = trips.filter(
        all_not_null("trip_period")
        & (F.col("rate_code_id") == STANDARD_RATE)
        & F.col("fare_amount").between(MIN_FARE, MAX_FARE)
        & is_plausible_distance()
    ).select("trip_period", "fare_amount", "trip_distance", duration_minutes())
    valid_trips = valid_trips.toDF("trip_period", "fare", "miles", "minutes").filter(
        is_plausible_duration(F.col("minutes"))
    )

    def has_variance(column: str) -> Column:
        return F.stddev_pop(column) > _EPSILON * F.avg(column)

    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_miles_fare = F.covar_pop("miles", "fare")
    cov_minutes_fare = F.covar_pop("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes**2
    per_mile = F.try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes, determinant
    )
    residual_variance = (
        F.var_pop("fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    is_full_rank = (
        has_variance("miles")
        & has_variance("minutes")
        & (determinant > _EPSILON * var_miles * var_minutes)
    )
    fits = valid_trips.groupBy("trip_period").agg(
        F.count("*").alias("num_trips"),
        (
            F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
        ).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
        is_full_rank.alias("is_unique"),
    )
    return fits.filter((F.col("num_trips") >= MIN_TRIPS) & F.col("is_unique")).drop(
        "is_unique"
    )
