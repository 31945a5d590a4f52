"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, generate_text, with_clashing_columns
from tripledger.llm import golay, queries, simhash
from tripledger.llm.components import connected_components


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    for group in find_components(
        [*close_pairs(fingerprints), *zip(fingerprints, fingerprints, strict=True)]
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, fingerprint, min_id) for doc_id, fingerprint in members)


def edge_case_documents():
    long_text = generate_text("long", 3000)
    rows = [(i, f"{long_text} {generate_text(i, i % 7)}") for i in range(10, 24)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one  TWO"),
        (6, "ÉA\xa0b c d"),
        (7, "éa\xa0b c d"),
    ]
    return [
        *rows,
        (None, "ONE"),
        (None, "alone"),
        (8, "twice"),
        (8, "twice"),
        (8, "same id"),
        (9, "a b " * 20_000),
    ]


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    error_masks = np.array(patterns, np.uint64).view(np.int64)
    for fingerprint in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 6)]:
        original_keys, _ = golay.fuzzy_keys(np.array([fingerprint]))
        keys, source_indices = golay.fuzzy_keys(fingerprint ^ error_masks)
        assert len(np.unique(source_indices[np.isin(keys, original_keys)])) == len(
            error_masks
        )


def test_segments_decode_to_one_or_six_codewords_and_keys_rarely_collide():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    assert set(
        (golay.nearby_codewords(fingerprints & 2**23 - 1) >= 0).sum(axis=1)
    ) == {1, 6}
    keys, _ = golay.fuzzy_keys(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 30


@pytest.mark.parametrize(("block", "distance"), [(8, 3), (1024, 3), (1024, 1)])
def test_skewed_buckets_preserve_connected_components(spark, block, distance):
    rng = np.random.default_rng(2)
    flip_masks = [
        sum(1 << 2 * int(bit) for bit in rng.choice(31, rng.integers(2, 6), False))
        for _ in range(300)
    ]
    fingerprints = sorted({-987654321987654321 ^ mask for mask in flip_masks})
    edges_df = simhash.find_near_duplicate_edges(
        create_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        distance,
        block,
    )
    assert find_components(collect_rows(edges_df)) == find_components(
        close_pairs(fingerprints, distance)
    )


def test_merges_connected_components_across_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(-5, -6)]
    )
    components_df = connected_components(
        create_df(spark, [*edges, (7000, 7000), (None, 1)], "a long, b long"),
        links_per_task=25,
    )
    labelled_nodes = collect_rows(components_df)
    assert find_components(labelled_nodes) == find_components(edges)
    assert len({component for _, component in labelled_nodes}) == 3


def test_groups_match_brute_force_on_edge_case_documents(spark, any_join):
    groups_df = simhash.near_duplicate_groups(
        with_clashing_columns(create_df(spark, edge_case_documents()), "fingerprint")
    )
    expected = list(expected_groups(edge_case_documents()))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in collect_rows(groups_df)
        ],
        expected,
    )
    assert len({fingerprint for _, fingerprint, min_id in expected if min_id == 10}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = with_clashing_columns(create_df(spark, edge_case_documents()))
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 5, 6, 7, None, 8, 8, 9, 10)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_df(spark, [])).isEmpty()


def test_rejects_hamming_distance_above_three(spark):
    with pytest.raises(ValueError, match="up to 3"):
        simhash.find_near_duplicate_edges(create_df(spark, [], "fingerprint long"), 4)


def test_groups_match_brute_force_on_sample_data(spark, small_data):
    documents = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in expected_groups(documents)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data), expected)
