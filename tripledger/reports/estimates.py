"""Fast single-scan estimates that shuffle only sketches and partial aggregates, never trip rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.digests import row_hash
from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import duration_minutes, pickup_date
from tripledger.reports.demand import PERCENTILES
from tripledger.schemas import DROPOFF, PICKUP, ROUTE

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
HEAVY_ROUTE_SHARE = 0.002
ROLLING_DAYS = 28


def _distinct_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(row_hash(*columns), HLL_REGISTER_BITS)


def distinct_trip_counts(source: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per file. The row with a null month covers all files."""
    sketch = _distinct_sketch(
        "vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid"
    )
    per_file = source.groupBy("file_month").agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    overall = per_file.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return per_file.unionByName(overall, allowMissingColumns=True).select(
        "file_month",
        "row_count",
        F.least(F.hll_sketch_estimate("sketch"), "row_count").alias("approx_trips"),
    )


def period_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of duration, fare and distance for each period."""
    measures = {
        "duration": duration_minutes(),
        "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
    }
    probabilities = [pct / 100 for pct in PERCENTILES]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("values"),
        )
        for name in measures
    ]
    per_period = (
        trips.withColumns(measures)
        .groupBy("trip_period")
        .agg(F.array(*summaries).alias("summaries"))
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    ).alias("pct", "approx_value")
    return (
        per_period.select("trip_period", F.inline("summaries"))
        .select("*", exploded_percentiles)
        .select("trip_period", "measure", "pct", "value_count", "approx_value")
    )


def heavy_routes(source: DataFrame, min_share: float = HEAVY_ROUTE_SHARE) -> DataFrame:
    """Return the heavy-hitter routes that each account for at least ``min_share`` of trips.

    Each task keeps one counter per zone pair, which takes no more space than a frequent-items sketch, so the
    counts are exact at no extra cost.
    """
    route_columns = ["pulocationid", "dolocationid"]
    counts = (
        source.filter(all_not_null(*route_columns))
        .groupBy(*route_columns)
        .agg(F.count("*").alias("approx_trips"))
    )
    total_trips = counts.agg(F.sum("approx_trips")).scalar()
    return counts.filter(F.col("approx_trips") / total_trips >= min_share)


def rolling_route_counts(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct routes per date and over its trailing 28-day window."""
    daily = (
        trips.filter(all_not_null(PICKUP, *ROUTE))
        .groupBy(pickup_date().alias("date"))
        .agg(F.count("*").alias("num_trips"), _distinct_sketch(*ROUTE).alias("sketch"))
    )
    # Explode each date's sketch to every date whose lookback window includes it.
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(ROLLING_DAYS - 1)))
    )
    is_same_day = F.col("age") == 0
    daily_metrics = exploded.groupBy(
        F.date_add("date", F.col("age")).alias("date")
    ).agg(
        F.max(F.when(is_same_day, F.col("num_trips"))).alias("num_trips"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "approx_routes_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_routes_28d"),
    )
    return daily_metrics.filter(all_not_null("num_trips"))
