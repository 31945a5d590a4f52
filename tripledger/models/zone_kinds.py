"""Cluster pickup zones by hourly demand profile, for example into commuter and nightlife areas."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.schemas import PICKUP
from tripledger.scratch import checkpointed
from tripledger.session import run_concurrently

log = logging.getLogger(__name__)

MIN_ZONE_TRIPS = 20
_NUM_RESTARTS = 6
_MAX_ITERATIONS = 500


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return the ``profile`` (24 hourly trip shares) of each pickup zone with at least ``MIN_ZONE_TRIPS`` trips."""
    hourly = trips.filter(all_not_null(PICKUP, "pu_location_id")).groupBy(
        "pu_location_id", F.hour(PICKUP).alias("hour")
    )
    zones = (
        hourly.count()
        .groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("num_trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col("num_trips"),
    )
    eligible_zones = zones.filter(F.col("num_trips") >= MIN_ZONE_TRIPS)
    return eligible_zones.select(
        "pu_location_id", "num_trips", profile.alias("profile")
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's ``cluster_id`` and the squared distance from its profile to the cluster centroid.

    Runs K-means to convergence with several seeds concurrently and keeps the best-fitting model.
    """
    zones = checkpointed(
        hourly_profiles(trips).withColumn("features", array_to_vector(F.col("profile")))
    )
    num_clusters = min(num_clusters, zones.select("profile").distinct().count())
    if num_clusters < 2:
        assigned = zones.withColumns(
            {"cluster_id": F.lit(0), "centre": F.col("profile")}
        )
    else:
        model = _fit_best_k_means(zones, num_clusters)
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        assigned = model.transform(zones).withColumn(
            "centre", centroids[F.col("cluster_id")]
        )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, centroid_share: (share - centroid_share) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assigned.select(
        "pu_location_id",
        "num_trips",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _fit_best_k_means(zones: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
        ).fit(zones)
        if model.summary.numIter >= _MAX_ITERATIONS:
            log.warning(
                "Start %d of K-means had not converged after %d iterations",
                seed,
                _MAX_ITERATIONS,
            )
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return (num_empty_clusters, model.summary.trainingCost), model

    return min(
        run_concurrently(zones.sparkSession, fit, range(_NUM_RESTARTS)),
        key=lambda result: result[0],
    )[1]
