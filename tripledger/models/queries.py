"""Entry points that fit each model on the datasets in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripledger.models.anomalies import score_trips
from tripledger.models.forecast import forecast_pickups
from tripledger.models.predictions import predict_durations, predict_tips
from tripledger.models.tariff import fit_tariffs
from tripledger.models.zone_kinds import cluster_zones
from tripledger.sources.datasets import read_raw_trips, source_trips, taxi_zones

TRAIN_BEFORE = datetime(2021, 9, 1)
FORECAST_HISTORY = date(2021, 1, 1), date(2021, 11, 30)
FORECAST_DAYS = 28


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each period's effective meter tariff."""
    return fit_tariffs(read_raw_trips(spark, data_dir))


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations from September onward, training on the preceding months."""
    return predict_durations(read_raw_trips(spark, data_dir), TRAIN_BEFORE)


def tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probability for card-paid trips from September onward, training on the preceding months."""
    return predict_tips(read_raw_trips(spark, data_dir), TRAIN_BEFORE)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily pickups for the first four weeks of December from year-to-date history."""
    source = source_trips(spark, data_dir)
    zones = taxi_zones(spark, data_dir)
    return forecast_pickups(source, zones, *FORECAST_HISTORY, FORECAST_DAYS)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return cluster_zones(read_raw_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw trip with its anomaly score and top contributing feature."""
    return score_trips(read_raw_trips(spark, data_dir))
