"""Approximate nearest neighbour search by cosine similarity, using a projection forest and exact reranking."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.frames import (
    bounded_sample,
    broadcast_model,
    skew_safe_join,
    materialize,
)
from tripledger.llm.projection_forest import Forest
from tripledger.operators.joins import broadcast_if_small

NUM_TREES = 6
SAMPLE_VECTORS = 32_768
TARGET_RECALL = 0.97
BLOCK_VECTORS = 4096
_LEAF_VECTORS = 1024
_MIN_DEPTH = 6
_SAMPLE_PER_LEAF = 4
# Exceeds the floating-point error of a cosine similarity, regardless of summation order.
_ROUNDING_TOLERANCE = 1e-10
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_TILE_KEYS = ("leaf", "row_block", "query_block")


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their assigned ``leaves``, the broadcast forest, and the number of leaves to probe."""

    rows: DataFrame
    dimensions: int
    forest: Broadcast
    probes: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate by id. Only vectors with duplicate ids are aggregated."""
    keyed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).filter("vec_id is not null")
    duplicate_ids = broadcast_if_small(
        materialize(
            keyed.groupBy("vec_id").count().filter("count > 1").select("vec_id")
        )
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = keyed.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = (
        valid_rows.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min("embedding"))
    )
    return valid_rows.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated)


def prune_duplicate_vectors(vectors: DataFrame, neighbours: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top-k results.

    Identical vectors have the same leaves and scores, and ties are broken by smallest id. A duplicate with more
    than ``neighbours`` lower-id copies is therefore never returned, even if the query is one of them. Pruning by
    hash before the shuffle avoids an all-pairs comparison within large groups of duplicates.
    """
    hashed = vectors.withColumn(
        "digest", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = hashed.select(
        "digest", F.col("vec_id").alias("last_id"), duplicate_rank.alias("copy")
    )
    cutoffs = materialize(ranked.filter(F.col("copy") == neighbours + 1).drop("copy"))
    with_cutoffs = skew_safe_join(hashed, cutoffs, "digest", "vec_id", "left")
    return with_cutoffs.filter("last_id is null or vec_id <= last_id").select(
        vectors.columns
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 vectors and their norms. Power-of-two scaling avoids overflow without extra rounding."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), dimensions)
        .astype(np.float64)
    )
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors, norms = _to_scaled_matrix(embeddings, dimensions)
    return (vectors / norms[:, None]).astype(np.float32)


def build_index(
    vectors: DataFrame,
    trees: int = NUM_TREES,
    neighbours: int = 5,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_VECTORS,
) -> VectorIndex:
    """Index (``vec_id``, ``embedding``) rows with a projection forest fitted on at most ``sample_size`` of them.

    The same sample is used to tune the number of probes needed to reach ``target_recall`` on the top
    ``neighbours`` results. Clustered vectors need few probes and random vectors need many. Tree depth grows with
    the row count but is capped to keep four sampled vectors per leaf, so increase ``sample_size`` for billions
    of rows.

    A row is dropped if its id or vector is null, or if the vector is zero, contains a null or non-finite value, or
    does not have the most common length. For duplicate ids, the lexicographically smallest vector is kept.
    """
    valid_rows = materialize(_clean_vectors(vectors))
    length_counts = valid_rows.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_rows = valid_rows.filter(F.size("embedding") == dimensions)
    sampled_embeddings = bounded_sample(valid_rows, "vec_id", sample_size).toArrow()[
        "embedding"
    ]
    sample = np.unique(_to_unit_vectors(sampled_embeddings, dimensions), axis=0)
    leaves_per_tree = min(
        max(2**_MIN_DEPTH, num_vectors / _LEAF_VECTORS),
        max(1, len(sample) / _SAMPLE_PER_LEAF),
    )
    forest = Forest.grow(sample, trees, int(math.log2(leaves_per_tree)))
    forest_bc = broadcast_model(vectors.sparkSession, forest)

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(forest_bc.value.leaves(_to_unit_vectors(embeddings, dimensions))),
            pa.list_(pa.int32()),
        )

    probes = forest.probes_for(sample, neighbours, target_recall)
    return VectorIndex(
        valid_rows.withColumn("leaves", assign_leaves("embedding")),
        dimensions,
        forest_bc,
        probes,
    )


def _rerank(
    queries: pa.Table, candidates: pa.Table, dimensions: int, neighbours: int
) -> pa.Table:
    """Return the top-k candidates per query within a tile. A pair's score is identical across tiles."""
    ids, (vectors, norms) = candidates["vec_id"].to_numpy(), _to_scaled_matrix(
        candidates["embedding"], dimensions
    )
    query_ids, neighbour_ids, scores = [], [], []
    query_rows = zip(
        queries["vec_id"].to_pylist(),
        *_to_scaled_matrix(queries["embedding"], dimensions),
        strict=True,
    )
    for query_id, query, query_norm in query_rows:
        indices = np.flatnonzero(ids != query_id)
        if len(indices) > neighbours:
            approx_scores = (vectors @ query / (norms * query_norm))[indices]
            indices = indices[
                approx_scores
                >= np.partition(approx_scores, -neighbours)[-neighbours]
                - _ROUNDING_TOLERANCE
            ]
        exact_scores = (vectors[indices] * query).sum(axis=1) / (
            norms[indices] * query_norm
        )
        top_k = np.lexsort((ids[indices], -exact_scores))[:neighbours]
        query_ids += [query_id] * len(top_k)
        neighbour_ids += ids[indices[top_k]].tolist()
        scores += exact_scores[top_k].tolist()
    return pa.table([query_ids, neighbour_ids, scores], schema=_NEIGHBOUR_SCHEMA)


def _assign_tiles(
    df: DataFrame, block_counts: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row to a block within its leaf, and replicate it across the other side's blocks for that leaf."""
    return (
        df.join(F.broadcast(block_counts), "leaf")
        .withColumn(block_col, F.pmod(F.xxhash64("vec_id"), F.col(block_col)))
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 5,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find the approximate nearest neighbours of each (``vec_id``, ``embedding``) query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity ``score``.

    Each query is routed only to the leaves selected by its priority-queue search. Large leaves are split into
    tiles of about ``block_vectors`` rows and as many queries, which bounds task size without dropping candidates.

    Ties are broken by smallest id, and a query's own id is excluded. Queries are validated and deduplicated in
    the same way as indexed rows. A query with fewer than ``neighbours`` candidates returns them all. Other
    columns are ignored, and the result is empty if the index or the queries are empty.
    """
    forest = index.forest
    dimensions = index.dimensions
    probes = index.probes

    @F.arrow_udf("array<int>")
    def probe_leaves(embeddings: pa.Array) -> pa.Array:
        leaves = [
            forest.value.visit(query, probes, neighbours)
            for query in _to_unit_vectors(embeddings, dimensions)
        ]
        return pa.array(leaves, pa.list_(pa.int32()))

    def explode_leaves(df: DataFrame, block_col: str) -> tuple[DataFrame, DataFrame]:
        df = df.select("vec_id", "embedding", F.explode_outer("leaves").alias("leaf"))
        return df, df.groupBy("leaf").agg(
            F.ceil(F.count("*") / block_vectors).alias(block_col)
        )

    valid_queries = _clean_vectors(queries).filter(F.size("embedding") == dimensions)
    query_rows, query_blocks = explode_leaves(
        materialize(valid_queries.withColumn("leaves", probe_leaves("embedding"))),
        "query_block",
    )
    index_rows, row_blocks = explode_leaves(
        prune_duplicate_vectors(index.rows, neighbours), "row_block"
    )
    # Safe to broadcast: at most one row per leaf, and the sample size bounds the number of leaves.
    block_counts = materialize(query_blocks.join(row_blocks, "leaf"))
    query_tiles = _assign_tiles(
        query_rows, block_counts, "query_block", "row_block"
    ).groupBy(*_TILE_KEYS)
    index_tiles = _assign_tiles(
        index_rows, block_counts, "row_block", "query_block"
    ).groupBy(*_TILE_KEYS)
    scored_pairs = query_tiles.cogroup(index_tiles).applyInArrow(
        lambda left, right: _rerank(left, right, dimensions, neighbours),
        "query_id long, vec_id long, score double",
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        scored_pairs.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= neighbours)
        .distinct()
    )
