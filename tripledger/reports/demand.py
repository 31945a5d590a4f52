"""Demand and trip durations over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import duration_minutes, pickup_date
from tripledger.functions.times import hours, midnight
from tripledger.operators.order_statistics import values_at_positions
from tripledger.operators.summaries import rollup_aggregates, trip_totals, with_averages
from tripledger.schemas import DROPOFF, PICKUP

PERCENTILES = (50, 90, 99)


def rollup_trip_totals(trips: DataFrame) -> DataFrame:
    """Roll up trip totals at four grains: grand total, period, date and payment type.

    The rollup runs on pre-aggregated totals to avoid expanding every trip once per grain.
    """
    keys = ["trip_period", "date", "payment_type"]
    grain = (
        F.when(F.grouping("trip_period") == 1, "total")
        .when(F.grouping("date") == 1, "period")
        .when(F.grouping("payment_type") == 1, "date")
        .otherwise("payment")
    )
    totals = (
        trip_totals(trips, *keys)
        .rollup(*keys)
        .agg(grain.alias("grain"), *rollup_aggregates())
    )
    return with_averages(totals).select(
        "grain", *keys, "num_trips", "total_fares", "total_tips", "avg_duration"
    )


def demand_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Aggregate demand, duration, fares and tipping by pickup weekday (1 is Monday) and hour."""
    weekday = (F.weekday(pickup_date()) + 1).alias("pickup_weekday")
    hour = F.hour(PICKUP).alias("pickup_hour")
    return with_averages(
        trip_totals(trips.filter(all_not_null(PICKUP)), weekday, hour)
    ).select(
        "pickup_weekday",
        "pickup_hour",
        "num_trips",
        "avg_duration",
        "avg_fares",
        (F.col("count_tips") / F.col("num_trips")).alias("tipped_share"),
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trip counts with a 7-day moving average, week-over-week ratio and month-to-date fares."""
    daily = trip_totals(trips.filter(all_not_null(PICKUP)), "date")
    # Explode each date's totals to every date whose lookback window includes it.
    lag_days = F.col("age")
    exploded = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    daily_metrics = exploded.groupBy(F.date_add("date", lag_days).alias("date")).agg(
        sum_if("num_trips", lag_days == 0).alias("num_trips"),
        (sum_if("num_trips", lag_days < 7) / 7).alias("avg_trips_7d"),
        (sum_if("num_trips", lag_days == 0) / sum_if("num_trips", lag_days == 7)).alias(
            "week_ratio"
        ),
        sum_if("total_fares", lag_days == 0).alias("fares"),
    )
    month_to_date_window = Window.partitionBy(F.trunc("date", "month")).orderBy("date")
    return (
        daily_metrics.filter(all_not_null("num_trips"))
        .withColumn("fares_month_to_date", F.sum("fares").over(month_to_date_window))
        .drop("fares")
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per date using linear interpolation."""
    durations = trips.filter(all_not_null(PICKUP, DROPOFF)).select(
        pickup_date().alias("date"), duration_minutes().alias("minutes")
    )
    positions, percentiles = {}, []
    for pct in PERCENTILES:
        rank = (F.col("group_size") - 1) * pct / 100
        positions |= {
            f"below_{pct}": F.floor(rank) + 1,
            f"above_{pct}": F.ceil(rank) + 1,
        }
        lower = F.col(f"below_{pct}")
        upper = F.col(f"above_{pct}")
        percentiles.append(
            (lower + (upper - lower) * (rank - F.floor(rank))).alias(f"p{pct}_duration")
        )
    bounds = values_at_positions(durations, ["date"], "minutes", positions)
    return bounds.select("date", F.col("group_size").alias("num_trips"), *percentiles)


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return the net ``change`` in active trips per timestamp (``at``), starting from zero on each date.

    A trip that spans midnight emits another start event at midnight, so dates can be processed independently.
    """
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    last_midnight = midnight(dropoff.cast("date"))
    events = [
        (pickup, 1),
        (
            F.when((pickup < last_midnight) & (last_midnight < dropoff), last_midnight),
            1,
        ),
        (F.when(last_midnight < dropoff, dropoff), -1),
    ]
    return (
        trips.filter((pickup < dropoff) & (dropoff <= pickup + hours(24)))
        .select(
            F.inline(
                F.array(
                    *(
                        F.struct(ts.alias("at"), F.lit(delta).alias("change"))
                        for ts, delta in events
                    )
                )
            )
        )
        .filter(all_not_null("at"))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    The running count is computed within each minute and then across a date's 1,440 minutes, so no task has
    to sort a full day of events. Trips with a non-positive duration or lasting over 24 hours are excluded.
    """
    deltas = _concurrency_deltas(trips).withColumn(
        "minute", F.window("at", "1 minute").start
    )
    running_delta = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minute_stats = (
        deltas.withColumn("rise", running_delta)
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            _first_peak_time("rise").alias("at"),
        )
        .withColumn("date", F.col("minute").cast("date"))
    )
    active_at_start = F.sum("change").over(
        Window.partitionBy("date").orderBy("minute")
    ) - F.col("change")
    return (
        minute_stats.withColumn("level", active_at_start + F.col("rise"))
        .groupBy("date")
        .agg(
            F.max("level").alias("peak_trips"),
            _first_peak_time("level").alias("peak_at"),
        )
    )


def _first_peak_time(count_column: str) -> Column:
    return F.min_by("at", F.struct(-F.col(count_column), "at"))
