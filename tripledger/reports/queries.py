"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.summaries import DAILY, MONTHLY, with_measures
from tripledger.reports import demand, estimates, network, payments, zones
from tripledger.sources.datasets import read_raw_trips, source_trips, taxi_zones


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with the derived measures used by the summaries."""
    return with_measures(read_raw_trips(spark, data_dir))


def payment_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by trip count for each date."""
    return payments.payment_ranks(read_raw_trips(spark, data_dir), DAILY).drop(
        "trip_share"
    )


def payment_rank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by trip count for each period, including their share of trips."""
    return payments.payment_ranks(read_raw_trips(spark, data_dir), MONTHLY)


def tip_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of tip percentages for each payment type."""
    return payments.tip_bands(read_raw_trips(spark, data_dir))


def net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day, excluding voided trips."""
    return payments.trips_net_of_reversals(read_raw_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return payments.fare_outliers(read_raw_trips(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip totals by period, date and payment type, including a grand total."""
    return demand.rollup_trip_totals(read_raw_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, duration, fares and tipping by weekday and hour."""
    return demand.demand_by_weekday_hour(read_raw_trips(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts with a 7-day moving average, week-over-week ratio and month-to-date fares."""
    return demand.compute_daily_trend(read_raw_trips(spark, data_dir))


def daily_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip durations for each date."""
    return demand.duration_percentiles(read_raw_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips for each date."""
    return demand.peak_concurrency(read_raw_trips(spark, data_dir))


def zone_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by month and pickup zone."""
    return zones.zone_summary(
        read_raw_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each period, including ties."""
    return zones.busiest_routes(
        read_raw_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport trips by period and direction."""
    return zones.airport_directions(
        read_raw_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def zone_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly pickups and dropoffs per zone, with the cumulative net inflow for each day."""
    return zones.hourly_flow(read_raw_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their centrality in the trip flow graph."""
    return network.flow_ranks(read_raw_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between all zones connected directly or indirectly by trips."""
    return network.travel_times(read_raw_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trips per file and across all files."""
    return estimates.distinct_trip_counts(source_trips(spark, data_dir))


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of duration, fare and distance for each period."""
    return estimates.period_quantiles(read_raw_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes, which account for a significant share of all source trips."""
    return estimates.heavy_routes(source_trips(spark, data_dir))


def approx_rolling_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per date and over a trailing 28-day window."""
    return estimates.rolling_route_counts(read_raw_trips(spark, data_dir))
