"""Tests that sequence packing preserves every token and uses close to the minimum number of sequences."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    requires_tokenizers,
    generate_text,
    with_clashing_columns,
)
from tripledger.llm import queries, tokens
from tripledger.llm.bin_search import best_fit_decreasing, improve_by_swaps
from tripledger.llm.buffers import flat_bytes
from tripledger.llm.packing import pack, assemble_sequences

pytestmark = requires_tokenizers


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 20_000)
    fragments = [
        *"   \n\t\r\x00\x1c\x85\xa0 　'.<é日😀7",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
        "\n\n",
    ]
    rng = random.Random(1)
    encoder = tokens.CachingEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for count in (500, 1, 0, 500, 500):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 25)))
                for _ in range(count)
            ),
        ]
        ids, offsets = encoder.encode(*flat_bytes(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_swaps_reduce_best_fit_bin_count():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(set(initial_bins)) == 3
    assert len(set(improve_by_swaps(lengths, initial_bins, 10))) == 2


@pytest.mark.parametrize("seed", range(5))
def test_swap_search_reaches_local_maximum_of_squared_bin_loads(seed):
    lengths = np.random.default_rng(seed).integers(12, 55, 70)
    bins = improve_by_swaps(lengths, np.arange(70), 100)
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 100
    for source, target in permutations(
        [items for items in bin_contents if sum(items) < 100], 2
    ):
        deltas = [
            *source,
            *(
                sum(outgoing) - incoming
                for n in (1, 2)
                for outgoing in combinations(source, n)
                for incoming in target
            ),
        ]
        for delta in deltas:
            new_loads = sum(source) - delta, sum(target) + delta
            assert (
                max(new_loads) > 100
                or new_loads[0] ** 2 + new_loads[1] ** 2
                <= sum(source) ** 2 + sum(target) ** 2
            )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(i, generate_text(i, i % 30)) for i in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "twice"),
        (202, "twice"),
        (203, generate_text(0, 20_000)),
    ]
    rows += [(204, " a" * 63), (205, " a" * 64), (206, " a" * 127)]
    chunks_df = tokens.tokenize_into_chunks(
        with_clashing_columns(create_df(spark, rows), "ids"), tokenizer_path(), 64, 2
    )
    packed_df = pack(
        with_clashing_columns(
            chunks_df.withColumnRenamed("start", "before"), "offset", "shard"
        ),
        64,
        shard_pieces=40,
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], list(expected_pieces(rows, 64)))
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.length for row in sequences_by_id.values()) == sorted(
        sequence_lengths(packed_rows, 64)
    )
    for row in packed_rows:
        assert (
            sequences_by_id[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_chunks_with_invalid_length_are_unassigned(spark):
    packed_df = pack(
        create_df(spark, [(None,), (0,), (9,), (8,), (3,)], "length int"), 8
    )
    assignments = [
        (row.length, row.sequence_id is not None, row.offset)
        for row in packed_df.collect()
    ]
    assert_same_rows(
        assignments,
        [
            (None, False, None),
            (0, False, None),
            (9, False, None),
            (8, True, 0),
            (3, True, 0),
        ],
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack(queries.tokenize_with_checksums(create_df(spark, [])), 1024)
    ).isEmpty()


def test_packing_is_near_optimal_on_sample_data(spark, small_data):
    packed_rows = queries.packed_sequences(spark, small_data).collect()
    documents = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(documents, 1024)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = sequence_lengths(packed_rows, 1024)
    assert len(lengths) <= 1.02 * sum(lengths) / 1024 + 1
