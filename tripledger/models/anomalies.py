"""Trip anomaly scoring, for detecting faulty meters and fraud."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.digests import row_hash
from tripledger.functions.measures import duration_minutes
from tripledger.models.features import distance_band, traffic_hour
from tripledger.operators.joins import broadcast_if_small
from tripledger.schemas import CHARGES, ROUTE
from tripledger.scratch import checkpointed

# Maps each scored feature to the columns that define its peer group.
PEER_GROUP_KEYS = {
    "distance": ROUTE,
    "duration": ("traffic_hour", "distance_band"),
    "fare": ("rate_code_id", "distance_band"),
    "tip": ("payment_type",),
    "total": ("vendor_id",),
}
# Smaller peer groups fall back to the global baseline.
MIN_PEER_GROUP_SIZE = 10

# Measures are binned in steps of about 2%, which bounds the size of a group's histogram.
_STEPS_PER_LOG_UNIT = 50
_MAX_MEASURE = 1e10
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Flat fares and exact totals have zero spread. With this floor, a 10% difference gives a z-score of 1.
_MIN_SPREAD_STEPS = 5


def score_trips(trips: DataFrame) -> DataFrame:
    """Add an ``anomaly_score`` and its top contributing feature, ``main_reason``, to every trip.

    Distance is compared by route, duration by hour and distance, fare by rate code and distance, tip rate by
    payment type, and the unexplained part of the total by vendor. Each feature gets a robust z-score from its
    peer group's median and interquartile range, which are resistant to outliers. The score is the Euclidean
    norm of the z-scores, about 2 for a typical trip. Missing values contribute zero.
    """
    features_df = _add_features(trips)
    baselines = checkpointed(_compute_baselines(features_df))
    global_baselines = dict(
        baselines.filter(F.col("peers").isNull())
        .select("aspect", "norm")
        .take(len(PEER_GROUP_KEYS))
    )
    peer_baselines = broadcast_if_small(baselines)
    for feature in PEER_GROUP_KEYS:
        feature_baselines = peer_baselines.filter(F.col("aspect") == feature).select(
            "peers", "norm"
        )
        features_df = features_df.join(
            feature_baselines.toDF(f"{feature}_peers", f"{feature}_norm"),
            f"{feature}_peers",
            "left",
        )

    def robust_z_score(feature: str) -> Column:
        baseline, (global_median, global_spread) = F.col(
            f"{feature}_norm"
        ), global_baselines.get(feature, (0, 1))
        deviation = F.col(f"{feature}_step") - F.coalesce(
            baseline.centre, F.lit(global_median)
        )
        return F.zeroifnull(
            F.abs(deviation) / F.coalesce(baseline.spread, F.lit(global_spread))
        ).alias(feature)

    z_scores = features_df.select(*trips.columns, *map(robust_z_score, PEER_GROUP_KEYS))
    return z_scores.withColumn(
        "largest", F.nullifzero(F.greatest(*PEER_GROUP_KEYS))
    ).select(
        *trips.columns,
        F.sqrt(
            sum(F.col(feature) * F.col(feature) for feature in PEER_GROUP_KEYS)
        ).alias("anomaly_score"),
        F.coalesce(
            *(
                F.when(F.col(feature) == F.col("largest"), feature)
                for feature in PEER_GROUP_KEYS
            )
        ).alias("main_reason"),
    )


def _log_steps(measure: Column) -> Column:
    """Scale a measure with asinh, which is logarithmic for large values but also handles zero and negative ones."""
    return (
        F.signum(measure)
        * F.asinh(F.least(F.abs(measure), F.lit(_MAX_MEASURE)))
        * _STEPS_PER_LOG_UNIT
    )


def _add_features(trips: DataFrame) -> DataFrame:
    """Add each feature's histogram bin (``_step``) and peer group key (``_peers``)."""
    scaled_features = {
        "distance": _log_steps(F.col("trip_distance")),
        "duration": _log_steps(duration_minutes()),
        "fare": _log_steps(F.col("fare_amount")),
        "tip": _log_steps(F.try_divide("tip_amount", F.abs("fare_amount"))),
        "total": _log_steps(F.col("total_amount"))
        - _log_steps(sum(map(F.zeroifnull, CHARGES))),
    }
    return trips.withColumns(
        {"traffic_hour": traffic_hour(), "distance_band": distance_band(steps=4)}
    ).withColumns(
        {
            f"{feature}_step": F.rint(value).try_cast("int")
            for feature, value in scaled_features.items()
        }
        | {
            f"{feature}_peers": row_hash(*columns)
            for feature, columns in PEER_GROUP_KEYS.items()
        }
    )


def _compute_baselines(features_df: DataFrame) -> DataFrame:
    """Compute each feature's median and spread (``norm``) per peer group and globally (null ``peers``)."""
    keys = ["aspect", "peers", "step"]
    feature_structs = [
        F.struct(
            F.lit(feature).alias("aspect"),
            *(F.col(f"{feature}_{key}").alias(key) for key in ("peers", "step")),
        )
        for feature in PEER_GROUP_KEYS
    ]
    counts = (
        features_df.select(F.inline(F.array(*feature_structs)))
        .dropna()
        .groupBy(*keys)
        .count()
    )
    histograms = counts.groupingSets([keys, ["aspect", "step"]], *keys).agg(
        F.sum("count").alias("count")
    )
    peer_window = Window.partitionBy("aspect", "peers")
    cumulative_share = F.sum("count").over(peer_window.orderBy("step")) / F.sum(
        "count"
    ).over(peer_window)

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("share_so_far") >= probability, F.col("step")))

    spread = F.greatest(
        (quantile(0.75) - quantile(0.25)) / _NORMAL_IQR, F.lit(_MIN_SPREAD_STEPS)
    )
    baseline = F.struct(quantile(0.5).alias("centre"), spread.alias("spread"))
    return (
        histograms.withColumn("share_so_far", cumulative_share)
        .groupBy("aspect", "peers")
        .agg(baseline.alias("norm"), F.sum("count").alias("trips"))
        .filter(F.col("peers").isNull() | (F.col("trips") >= MIN_PEER_GROUP_SIZE))
    )
