"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.frames import skew_safe_join, materialize

EDGES_PER_TASK = 500_000


def _random_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a unique pseudorandom priority for each node, determined by ``seed``."""
    return nodes * (np.random.default_rng(seed).integers(2**62) * 2 + 1)


def local_components(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the leader of each node's component.

    The leader is the component's first node in a pseudorandom order determined by ``seed``.
    """
    endpoints = np.concatenate([src, dst])
    _, first_indices, ranks = np.unique(
        _random_priorities(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    src, dst = ranks[: len(src)], ranks[len(src) :]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _contract(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, leaders = local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy(), seed
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": leaders,
                "turn": _random_priorities(leaders, seed),
            }
        )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct())


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` for the edges between the long columns ``a`` and ``b``.

    A component is identified by one of its nodes. In each iteration, every task finds the local components of a
    partition of about ``links_per_task`` edges. Each node is then relabelled with the first-ranked leader among
    its local components, which leaves a much smaller graph. Leaders are ranked in a new random order every
    iteration, so even a path graph converges in a logarithmic number of iterations, and no task ever holds an
    entire large component. Self-loops and edges with a null endpoint are ignored.
    """
    label_history = []
    edges = _clean_edges(edges.select("a", "b"))
    while num_edges := edges.count():
        symmetric_edges = edges.union(edges.select("b", "a"))
        partitioned_edges = symmetric_edges.repartitionByRange(
            math.ceil(2 * num_edges / links_per_task), "a", "b"
        )
        contract = partial(_contract, seed=len(label_history))
        local_leaders = materialize(
            partitioned_edges.mapInArrow(contract, "node long, leader long, turn long")
        )
        labels = materialize(
            local_leaders.groupBy("node").agg(
                F.min_by("leader", "turn").alias("component")
            )
        )
        relabelled = skew_safe_join(
            local_leaders, labels.toDF("leader", "other"), "leader", "node"
        ).join(labels, "node")
        edges = _clean_edges(relabelled.select("component", "other"))
        label_history.append(labels)
    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        resolved = skew_safe_join(
            labels, components.toDF("component", "merged"), "component", "node", "left"
        )
        components = materialize(
            resolved.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components
