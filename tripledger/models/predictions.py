"""Train duration and tip models on trips before a cutoff time and predict on the remaining trips."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import (
    MAX_RIDE_MINUTES,
    MIN_RIDE_MINUTES,
    is_plausible_distance,
    is_plausible_duration,
    duration_minutes,
    positive_flag,
)
from tripledger.functions.times import wall_time
from tripledger.models.features import distance_band, traffic_hour
from tripledger.schemas import PICKUP, ROUTE
from tripledger.scratch import checkpointed

log = logging.getLogger(__name__)

# The ridge penalty is equivalent to a prior of this many trips, which shrinks rare zones toward the mean.
_PRIOR_TRIPS = 3.0

# Fallback predictions for when there is no training data.
_DEFAULT_MINUTES_PER_MILE = 5.0
_DEFAULT_TIP_PROBABILITY = 0.5


def predict_durations(trips: DataFrame, train_before: datetime) -> DataFrame:
    """Return plausible trips from ``train_before`` onward with their actual and predicted durations in minutes.

    Traffic has a multiplicative effect, so log duration is regressed on log distance terms, the hour and both
    zones. Exponentiating the prediction estimates the median, which is robust to stuck meters.
    """
    categorical = _as_categories(
        hour=traffic_hour(), origin=F.col(ROUTE[0]), destination=F.col(ROUTE[1])
    )
    miles = F.col("trip_distance")
    numeric = {"log_miles": F.log(miles + 0.1), "log_long_miles": F.log(miles + 1)}
    valid_trips = trips.withColumns(
        {"duration_minutes": duration_minutes()} | categorical | numeric
    ).filter(is_plausible_distance() & is_plausible_duration(F.col("duration_minutes")))
    train_df, test_df = _train_test_split(valid_trips, train_before)
    weighted_df = train_df.groupBy(*categorical, distance_band(steps=4)).agg(
        F.count("*").alias("weight"),
        F.avg(F.log("duration_minutes")).alias("label"),
        *(F.avg(name).alias(name) for name in numeric),
    )
    prediction = miles * _DEFAULT_MINUTES_PER_MILE
    if model := _fit_ridge_model(
        LinearRegression(), weighted_df, list(categorical), list(numeric)
    ):
        test_df = model.transform(test_df)
        prediction = F.exp("prediction")
    prediction = F.greatest(
        F.least(prediction, F.lit(MAX_RIDE_MINUTES)), F.lit(MIN_RIDE_MINUTES)
    )
    return test_df.select(
        PICKUP, *ROUTE, miles, "duration_minutes", prediction.alias("predicted_minutes")
    )


def predict_tips(
    trips: DataFrame, train_before: datetime, card_payment: int = 1
) -> DataFrame:
    """Return card-paid trips from ``train_before`` onward with their tip label and predicted tip probability.

    Other trips are excluded because cash tips aren't recorded. To avoid target leakage, the logistic model uses
    neither the tip nor the total, which includes it.
    """
    categorical = _as_categories(
        hour=F.hour(PICKUP),
        origin=F.col("pu_location_id"),
        distance=distance_band(steps=2),
        rate=F.col("rate_code_id"),
        in_congestion_zone=F.col("congestion_surcharge") > 0,
    )
    card_trips = trips.filter(
        (F.col("payment_type") == card_payment) & all_not_null("tip_amount")
    )
    train_df, test_df = _train_test_split(
        card_trips.withColumns(categorical | {"label": positive_flag("tip_amount")}),
        train_before,
    )
    weighted_df = train_df.groupBy(*categorical, "label").agg(
        F.count("*").alias("weight")
    )
    probability = F.lit(_DEFAULT_TIP_PROBABILITY)
    if model := _fit_ridge_model(
        LogisticRegression(family="binomial", tol=1e-4), weighted_df, list(categorical)
    ):
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    is_tipped = F.col("label").alias("is_receiving_tip")
    return test_df.select(
        PICKUP,
        "pu_location_id",
        "trip_distance",
        is_tipped,
        probability.alias("tip_probability"),
    )


def _as_categories(**columns: Column) -> dict[str, Column]:
    """Cast the columns to string categories, treating null as its own category."""
    return {
        name: F.coalesce(column.cast("string"), F.lit("unknown"))
        for name, column in columns.items()
    }


def _train_test_split(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return trips.filter(F.col(PICKUP) < wall_time(cutoff)), trips.filter(
        F.col(PICKUP) >= wall_time(cutoff)
    )


def _fit_ridge_model(
    estimator: Estimator,
    weighted_df: DataFrame,
    categorical_cols: list[str],
    numeric_cols: Sequence[str] = (),
) -> PipelineModel | None:
    """Fit a ridge model on weighted rows with one-hot encoded categories. Unseen categories have no effect."""
    weighted_df = checkpointed(weighted_df)
    trip_count = weighted_df.agg(F.sum("weight")).first()[0]
    if not trip_count:
        log.warning(
            "There are no earlier trips to learn from, so the predictions are a rule of thumb"
        )
        return None
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "indicators")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
        estimator.setParams(
            weightCol="weight",
            regParam=_PRIOR_TRIPS / trip_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)
