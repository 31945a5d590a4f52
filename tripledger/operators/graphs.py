"""Iterative graph algorithms over an edge DataFrame with ``source``, ``target`` and a positive ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.joins import broadcast_if_small
from tripledger.scratch import checkpointed

_RANK_STEPS_PER_CHECKPOINT = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank of each ``node``. Ranks sum to 1, with an L1 error of at most ``tolerance``.

    A dangling node (no outgoing edges) distributes its rank uniformly. That only scales the solution of
    ``rank = 1 + damping * inflow``, so this simpler system is iterated and the result is normalized.
    """
    transitions = edges.join(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), "source"
    ).select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    # A zero-weight self-loop keeps each node in the result and carries its previous rank forward.
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    stored_links = checkpointed(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )
    links = broadcast_if_small(stored_links)
    is_loop = F.col("share") == 0

    ranks = stored_links.filter(is_loop).select(
        F.col("source").alias("node"), F.lit(1 / (1 - damping)).alias("rank")
    )
    while True:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            contributions = ranks.join(links, F.col("node") == F.col("source"))
            ranks = contributions.groupBy(F.col("target").alias("node")).agg(
                (1 + damping * F.sum(F.col("rank") * F.col("share"))).alias("rank"),
                F.max(F.when(is_loop, F.col("rank"))).alias("previous"),
            )
        ranks = checkpointed(ranks)
        diff = F.col("rank") - F.col("previous")
        count, total, net_diff, l1_diff = ranks.agg(
            F.count("*"), F.sum("rank"), F.sum(diff), F.sum(F.abs(diff))
        ).first()
        if not count or 2 * l1_diff * damping / (1 - damping) <= tolerance * total:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
        # Rank lost at dangling nodes slows convergence, so rescale the inflow to balance gains and losses.
        ranks = ranks.select(
            "node",
            (1 + (F.col("rank") - 1) * (count / (count - net_diff))).alias("rank"),
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum total ``weight`` from each ``source`` to every other reachable ``target``.

    Each iteration extends only the paths improved by the previous one, stopping when none improves.
    """
    hops = broadcast_if_small(
        edges.select("source", "target", "weight").toDF("target", "next", "hop_weight")
    )
    best_paths = frontier = edges
    while not frontier.isEmpty():
        extended_paths = frontier.join(hops, "target").select(
            "source",
            F.col("next").alias("target"),
            (F.col("weight") + F.col("hop_weight")).alias("offered"),
        )
        candidates = best_paths.select("source", "target", "weight").unionByName(
            extended_paths.filter(F.col("source") != F.col("target")),
            allowMissingColumns=True,
        )
        min_weight = F.least(F.min("weight"), F.min("offered"))
        best_paths = checkpointed(
            candidates.groupBy("source", "target").agg(
                min_weight.alias("weight"),
                (~min_weight.eqNullSafe(F.min("weight"))).alias("is_improved"),
            )
        )
        frontier = best_paths.filter("is_improved")
    return best_paths.select("source", "target", "weight")
