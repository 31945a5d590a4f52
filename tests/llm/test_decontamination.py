"""Tests that winnowing-based decontamination exactly matches a brute-force comparison of all windows."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)
from tripledger.llm import queries
from tripledger.llm.decontamination import drop_contaminated, find_contamination, winnow
from tripledger.llm.words import ascii_words

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(documents, items):
    """Yield each document's id, word count, matched word positions and matched benchmark item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    widths = set(map(len, item_ids_by_window))
    for doc_id, text in documents:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_window:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_window[words[start : start + width]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def digest(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def to_spans(positions):
    runs = [
        [position for _, position in run]
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def assert_matches_brute_force(spark, documents, items):
    result_df = find_contamination(
        with_clashing_columns(create_df(spark, documents), "window", "item_id"),
        with_clashing_columns(create_df(spark, items, BENCHMARK_SCHEMA), "width"),
    )
    expected = [
        (doc_id, num_words, to_spans(positions), ids)
        for doc_id, num_words, positions, ids in brute_force_contamination(
            documents, items
        )
    ]
    assert_same_rows(result_df, expected)


def test_finds_all_matches_in_repetitive_text(spark):
    rng = random.Random(3)

    def generate_rows(num_rows, num_words):
        return [
            (i, " ".join(rng.choices("ab", [3, 1], k=num_words)))
            for i in range(num_rows)
        ]

    short_items = [
        (9, "b a a b b a b"),
        (10, "b a a b b a b a a"),
        (11, "a b b b a a b a"),
    ]
    assert_matches_brute_force(
        spark,
        generate_rows(40, 90),
        [*generate_rows(8, 14), (8, "a " * 30), *short_items],
    )


@pytest.mark.parametrize("item_words", [1, 5, 6])
def test_finds_all_matches_for_items_of_one_word_or_near_ngram_size(spark, item_words):
    item = generate_text("item", item_words)
    assert_matches_brute_force(
        spark,
        [
            (1, item),
            (2, f"{item} {generate_text(2, 20)} {item} {item}"),
            (3, generate_text(3, 20)),
        ],
        [(1, item)],
    )


def test_edge_case_documents_and_items_match_brute_force(spark, any_join):
    item = generate_text("item", 30).split()
    items = [
        (10, " ".join(item)),
        (10, " ".join(item)),
        (9, " ".join(item[:12])),
        (2, "Été, 42!"),
    ]
    items += [(3, None), (4, "?!"), (None, generate_text("unnamed", 10))]
    documents = [
        (1, None),
        (2, ""),
        (3, " ".join(item[:9])),
        (4, "-\n".join(item[5:15]).upper()),
        (5, f"{generate_text(5, 30_000)} {' '.join(item)}"),
        (6, "été 42 and ÉTé_42"),
        (6, "été 42 and ÉTé_42"),
        (6, "the same id, but clean 😀"),
        (None, " ".join(item[:10] + item[20:])),
        (7, generate_text("unnamed", 10)),
    ]
    assert_matches_brute_force(spark, documents, items)


def test_finds_match_at_end_of_very_long_document(spark):
    documents_df = create_df(
        spark, [(1, f"{generate_text(1, 1000)} " * 500 + generate_text(2, 10))]
    )
    items = [(7, generate_text(2, 10))]
    expected = [(1, 500_010, [{"start": 500_000, "end": 500_010}], [7])]
    assert_same_rows(
        find_contamination(documents_df, create_df(spark, items, BENCHMARK_SCHEMA)),
        expected,
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, generate_text(1, 20))])


def test_drops_only_contaminated_rows(spark):
    documents_df = with_clashing_columns(
        create_df(
            spark, [(1, generate_text(1, 12)), (1, generate_text(2, 12)), (None, None)]
        )
    )
    clean_df = drop_contaminated(
        documents_df, create_df(spark, [(1, generate_text(1, 10))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, generate_text(2, 12)), (None, None)]
    )


def test_fingerprint_density_is_about_two_sevenths(spark):
    fingerprints_df = winnow(
        create_df(spark, [(1, generate_text(1, 7000))]).select(
            ascii_words(F.col("text")).alias("words")
        ),
        [10],
        5,
    )
    assert 1900 < fingerprints_df.count() < 2100
    assert not uses_python_udf(fingerprints_df)


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, small_data):
    documents = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.read_table(spark, small_data, "benchmark").collect()
    expected = [
        (doc_id, num_words, len(positions), len(ids), digest(ids), bool(positions))
        for doc_id, num_words, positions, ids in brute_force_contamination(
            documents, items
        )
    ]
    assert_same_rows(queries.benchmark_overlap(spark, small_data), expected)
