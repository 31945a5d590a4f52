"""Test the zone graph algorithms against matrix-based reference implementations."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tripledger.operators.graphs import page_rank, shortest_paths
from tripledger.reports import queries
from tripledger.schemas import DOUBLE, INT, schema_of
from tripledger.session import create_local_dataframe
from tripledger.sql_parts import DURATION

EDGE_SCHEMA = schema_of(source=INT, target=INT, weight=DOUBLE)


@pytest.fixture(params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def reference_pagerank(edges):
    nodes, weights = to_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(zip(nodes, ranks.tolist(), strict=True))


def all_pairs_shortest_paths(edges):
    nodes, distances = to_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return [
        (nodes[i], nodes[j], float(distances[i, j]))
        for i, j in np.argwhere(np.isfinite(distances))
        if i != j
    ]


def test_zone_ranks_match_reference_pagerank(spark, data_dir):
    routes_sql = "SELECT pu_location_id, do_location_id, count(*) FROM raw_trip_data GROUP BY ALL"
    edges = collect_rows(
        run_sql(f"FROM ({routes_sql}) WHERE COLUMNS(*) IS NOT NULL", data_dir)
    )
    expected = [
        (zone, sum(n for _, target, n in edges if target == zone), rank)
        for zone, rank in reference_pagerank(edges)
    ]
    assert_same_rows(queries.zone_flow_rank(spark, data_dir), expected)


def test_pagerank_handles_dangling_node_self_loop_and_cycle(spark, any_join):
    edges = [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (3, 1, 5.0),
        (3, 4, 1.0),
        (3, 5, 1.0),
        (5, 5, 2.0),
    ]
    assert_same_rows(
        page_rank(create_local_dataframe(spark, edges, EDGE_SCHEMA), tolerance=1e-3),
        reference_pagerank(edges),
        1e-3,
    )


def test_travel_times_match_reference_shortest_paths(spark, data_dir):
    edges_sql = f"""
        SELECT pu_location_id, do_location_id, list_sort(list({DURATION}))[(count(*) + 1) // 2] FROM raw_trip_data
        WHERE pu_location_id <> do_location_id AND {DURATION} BETWEEN 1 AND 180 GROUP BY 1, 2 HAVING count(*) >= 3"""
    edges = collect_rows(run_sql(edges_sql, data_dir))
    direct_minutes = {(source, target): minutes for source, target, minutes in edges}
    expected = [
        (*path, direct_minutes.get(path[:2]))
        for path in all_pairs_shortest_paths(edges)
    ]
    assert_same_rows(queries.zone_fastest_paths(spark, data_dir), expected)


def test_shortest_paths_prefer_cheaper_multi_hop_path_over_direct_edge(spark, any_join):
    edges = [(n, n + 1, 1.0) for n in range(9)] + [
        (0, 9, 50.0),
        (9, 0, 2.0),
        (20, 21, 1.0),
    ]
    assert_same_rows(
        shortest_paths(create_local_dataframe(spark, edges, EDGE_SCHEMA)),
        all_pairs_shortest_paths(edges),
    )
