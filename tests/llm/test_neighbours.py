"""Tests that approximate nearest neighbour search has high recall and scores and ranks its results exactly."""

from itertools import islice

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, with_clashing_columns
from tripledger.llm import queries
from tripledger.llm.neighbours import (
    build_index,
    prune_duplicate_vectors,
    nearest_neighbours,
)
from tripledger.llm.projection_forest import Forest

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clustered_vectors_need_few_probes():
    rng = np.random.default_rng(0)
    vectors = unit(
        rng.normal(size=(200, 32)).repeat(20, axis=0)
        + 0.2 * rng.normal(size=(4000, 32))
    )
    forest = Forest.grow(vectors, trees=6, depth=6)
    assert sorted(forest.search(vectors[0])) == list(range(6 * 64))
    assert (
        list(islice(forest.search(vectors[0]), 6))
        == forest.leaves(vectors[:1])[0].tolist()
    )
    assert forest.probes_for(vectors, neighbours=5, recall=0.97) <= 8


def test_search_continues_until_enough_candidates():
    vectors = unit(np.random.default_rng(2).normal(size=(256, 8)))
    forest = Forest.grow(vectors, trees=3, depth=6)
    for query in vectors[:20]:
        assert (
            np.isin(
                forest.leaves(vectors), forest.visit(query, probes=1, neighbours=30)
            )
            .any(axis=1)
            .sum()
            > 30
        )


@pytest.mark.parametrize("growth", [1.0, 2.0], ids=["copies", "multiples"])
def test_breaks_ties_by_smallest_id_for_heavily_duplicated_vector(spark, growth):
    vectors = np.random.default_rng(1).normal(size=(150, 8))
    vectors[::3] = np.outer(growth ** np.arange(50), vectors[0])
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df, trees=2),
        vectors_df.filter("vec_id % 3 = 0"),
        3,
        block_vectors=16,
    )
    expected = [
        (query_id, rank, neighbour_id, 1.0)
        for query_id in range(0, 150, 3)
        for rank, neighbour_id in enumerate(
            [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id][:3], 1
        )
    ]
    assert_same_rows(result_df, expected)


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(spark, any_join):
    duplicate_rows = [(i, [1.0, 2.0]) for i in range(100, 0, -1)]
    other_rows = [(200, [2.0, 1.0]), (201, [2.0, 1.0])]
    pruned_df = prune_duplicate_vectors(
        create_df(spark, duplicate_rows + other_rows, VECTOR_SCHEMA), neighbours=3
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [1, 2, 3, 4, 200, 201]


def test_duplicate_id_uses_smallest_valid_vector(spark, any_join):
    vectors_df = create_df(
        spark,
        [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (2, [3.0, 4.0]), (2, [0.0, 0.0]), (2, None)],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df),
        [(1, 1, 2, 0.6), (2, 1, 1, 0.6)],
    )


def test_ignores_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark,
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
            VECTOR_SCHEMA,
        ),
        "leaf",
        "score",
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(nearest_neighbours(build_index(vectors_df), vectors_df), expected)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df).isEmpty()


def test_recall_against_brute_force_on_sample_data(spark, large_data):
    table = queries.read_table(spark, large_data, "embeddings").toArrow()
    index_by_id = {vec_id: i for i, vec_id in enumerate(table["vec_id"].to_pylist())}
    vectors = unit(np.array(table["embedding"].to_pylist()))
    results = sorted(collect_rows(queries.nearest_embeddings(spark, large_data)))
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in sorted(index_by_id)
        if query_id % 50 == 0
        for rank in range(1, 6)
    ]
    true_positives = 0
    for query_id, _, vec_id, score in results:
        similarities = vectors @ vectors[index_by_id[query_id]]
        assert vec_id != query_id and score == pytest.approx(
            similarities[index_by_id[vec_id]], abs=1e-14
        )
        true_positives += index_by_id[vec_id] in np.argsort(-similarities)[1:6]
    assert true_positives / len(results) >= 0.9
