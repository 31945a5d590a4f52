"""Forecast daily pickups per zone several weeks ahead."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_date
from tripledger.scratch import checkpointed

# Days whose residual exceeds this multiple of the median absolute residual, such as storms, are excluded from the fit.
_OUTLIER_THRESHOLD = 4.5


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("date")


def forecast_pickups(
    source: DataFrame,
    zones: DataFrame,
    history_start: date,
    history_end: date,
    horizon_days: int,
) -> DataFrame:
    """Return each zone's actual and forecast daily pickups for the ``horizon_days`` days after ``history_end``.

    The model is fitted on ``history_start`` through ``history_end``. Most zones have too few trips to fit their own
    trend, so citywide demand is forecast with a linear trend per day of the week and allocated to zones by their
    historical share of trips.
    """
    horizon = history_end + timedelta(days=1), history_end + timedelta(
        days=horizon_days
    )
    daily_counts = (
        source.filter(pickup_date().between(history_start, horizon[1]))
        .groupBy(
            F.col("pulocationid").alias("location_id"), pickup_date().alias("date")
        )
        .agg(F.count("*").alias("trips"))
    )
    daily_counts = checkpointed(daily_counts.join(zones, "location_id", "left_semi"))
    history = daily_counts.filter(F.col("date") <= history_end)

    date_spine = source.sparkSession.range(1).select(
        _explode_date_range(history_start, history_end), F.lit(0).alias("trips")
    )
    city_totals = (
        history.select("date", "trips")
        .union(date_spine)
        .groupBy("date")
        .agg(F.sum("trips").alias("trips"))
    )
    zone_totals = history.groupBy("location_id").agg(F.sum("trips").alias("zone_trips"))
    zone_share = F.zeroifnull(
        F.col("zone_trips") / history.agg(F.sum("trips")).scalar()
    )

    city_forecast = F.greatest(
        F.col("intercept") + F.col("slope") * F.unix_date("date"), F.lit(0.0)
    )
    return (
        zones.join(zone_totals, "location_id", "left")
        .select("location_id", "zone_trips", _explode_date_range(*horizon))
        .join(
            F.broadcast(_fit_weekday_trends(city_totals)),
            F.weekday("date") == F.col("weekday"),
            "left",
        )
        .join(
            daily_counts.filter(F.col("date") > history_end),
            ["location_id", "date"],
            "left",
        )
        .select(
            "location_id",
            "date",
            F.zeroifnull("trips").alias("actual_trips"),
            (zone_share * city_forecast).alias("forecast_trips"),
        )
    )


def _fit_weekday_trends(city_totals: DataFrame) -> DataFrame:
    """Fit a linear trend for each day of the week, excluding outliers, and return one row per trend."""
    days = city_totals.select(
        F.weekday("date").alias("weekday"), F.unix_date("date").alias("day"), "trips"
    )
    weekday_window = Window.partitionBy("weekday")
    slope = F.zeroifnull(F.regr_slope("trips", "day").over(weekday_window))
    initial_fit = F.avg("trips").over(weekday_window) + slope * (
        F.col("day") - F.avg("day").over(weekday_window)
    )
    days = days.withColumn("error", F.abs(F.col("trips") - initial_fit))
    days = days.withColumn(
        "is_usual",
        F.col("error") <= _OUTLIER_THRESHOLD * F.median("error").over(weekday_window),
    )
    slope = F.zeroifnull(F.regr_slope("trips", "day"))
    inliers = days.filter("is_usual").groupBy("weekday")
    return inliers.agg(
        slope.alias("slope"), (F.avg("trips") - slope * F.avg("day")).alias("intercept")
    )
