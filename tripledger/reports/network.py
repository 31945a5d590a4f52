"""Graph analytics on taxi zones. Trips are scanned once, and iterations run only on the aggregated routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import is_plausible_duration, duration_minutes
from tripledger.operators.graphs import page_rank, shortest_paths
from tripledger.operators.order_statistics import values_at_positions
from tripledger.schemas import ROUTE
from tripledger.scratch import checkpointed

MIN_LEG_TRIPS = 3


def flow_ranks(trips: DataFrame) -> DataFrame:
    """Compute each zone's arrival count and trip-weighted PageRank, a measure of long-run taxi flow."""
    edges = checkpointed(
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        page_rank(edges)
        .join(arrivals, "node", "left")
        .select(
            F.col("node").alias("location_id"),
            F.zeroifnull("arrivals").alias("arrivals"),
            F.col("rank").alias("flow_rank"),
        )
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between zones, along with the direct time where an edge exists.

    An edge (leg) is a route with at least three trips of plausible duration, weighted by their median duration.
    """
    durations = trips.select(*ROUTE, duration_minutes()).toDF(
        "source", "target", "minutes"
    )
    durations = durations.filter(
        (F.col("source") != F.col("target")) & is_plausible_duration(F.col("minutes"))
    )
    group_size = F.col("group_size")
    medians = values_at_positions(
        durations, ["source", "target"], "minutes", {"weight": F.ceil(group_size / 2)}
    )
    edges = checkpointed(medians.filter(group_size >= MIN_LEG_TRIPS).drop("group_size"))
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct"), ["source", "target"], "left")
        .toDF("from_location_id", "to_location_id", "fastest_minutes", "direct_minutes")
    )
