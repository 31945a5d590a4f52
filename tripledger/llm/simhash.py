"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripledger.llm import golay
from tripledger.llm.buffers import iter_texts
from tripledger.llm.components import connected_components, local_components
from tripledger.llm.frames import (
    document_key,
    skew_safe_join,
    materialize,
    shuffle_partitions,
    without,
)
from tripledger.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
BLOCK_FINGERPRINTS = 1024
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting the bits that are set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column. Words are split on ASCII whitespace, and only A-Z are lowercased."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_fingerprint(text, shingle_words) for text in iter_texts(texts)],
            pa.int64(),
        )

    return simhash(text)


def _add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _split_skewed_buckets(buckets: DataFrame, block_size: int) -> DataFrame:
    """Split each skewed bucket into blocks and give each pair of blocks its own key, so all pairs are compared."""
    skewed_buckets = (
        buckets.groupBy("key")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 2")
    )
    key, num_blocks = F.col("key"), F.col("blocks")
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block)
    pair_keys = F.transform(
        other_blocks,
        lambda other: F.xxhash64(key, F.least(block, other), F.greatest(block, other)),
    )
    return (
        buckets.join(broadcast_if_small(materialize(skewed_buckets)), "key", "left")
        .select(key, "fingerprint", F.explode_outer(pair_keys).alias("tile"))
        .select(F.coalesce("tile", key).alias("key"), "fingerprint")
    )


def _find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints that share a key and return a spanning forest of those within ``max_distance``."""
    sources = [fingerprints[:0]]
    targets = [fingerprints[:0]]
    rows = np.arange(len(keys))
    bucket_ends = np.searchsorted(keys, keys, "right")
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            break
        left = fingerprints[rows]
        right = fingerprints[rows + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        sources.append(left[is_match])
        targets.append(right[is_match])
    nodes, roots = local_components(np.concatenate(sources), np.concatenate(targets))
    return pa.record_batch({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Merge-join key-sorted rows with themselves, carrying each batch's last bucket over to the next batch."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _find_spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(keys, fingerprints, max_distance)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_FINGERPRINTS
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct, near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Fingerprints are
    compared only if they share a Golay key, in groups of at most about twice ``block_size``. Each bucket emits a
    spanning forest rather than all of its pairs, so the output grows linearly with the number of fingerprints.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find all pairs only up to {golay.MAX_DISTANCE} differing bits"
        )
    repartitioned = fingerprints.select("fingerprint").repartition(
        shuffle_partitions(fingerprints), "fingerprint"
    )
    buckets = _split_skewed_buckets(
        repartitioned.mapInArrow(_add_bucket_keys, "key long, fingerprint long"),
        block_size,
    )
    sorted_buckets = buckets.repartition("key").sortWithinPartitions("key")
    return sorted_buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint``, and its group's canonical document as ``first``.

    Most documents are singletons, which skip canonical document selection and get a null ``first``.
    """
    fingerprinted = materialize(
        documents.select(
            document_key(), fingerprint(F.col("text"), shingle_words)
        ).toDF("document", "fingerprint")
    )
    rank = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(rank).alias("rank"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        "copies > 1 or component is not null"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = materialize(
        members.groupBy("component").agg(F.min("rank")["document"].alias("first"))
    )
    canonical_by_fingerprint = materialize(
        skew_safe_join(members, canonical_docs, "component", "fingerprint").select(
            "fingerprint", "first"
        )
    )
    return skew_safe_join(
        fingerprinted, canonical_by_fingerprint, "fingerprint", "document", "left"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and no such pair is
    missed. Fingerprints are deduplicated before the search.

    A text of fewer than ``shingle_words`` words is a single shingle. A null or blank text has fingerprint 0, which
    is matched like any other. Duplicate rows are all returned. ``component_id`` is null only if every id in the
    group is null. A tie in a bit's majority vote resolves to 0. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    component_id = F.coalesce("first.doc_id", "document.doc_id")
    return groups.select(
        "document.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group, with all its columns."""
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance).filter(
        F.col("first").isNotNull()
    )
    copy_counts = grouped.groupBy("document", "first").count()
    is_canonical = F.col("document") == F.col("first")
    duplicates = materialize(copy_counts.filter(~is_canonical | (F.col("count") > 1)))
    unique_docs = without(documents, duplicates)
    duplicated_canonical_keys = duplicates.filter(is_canonical).select("document")
    if duplicated_canonical_keys.isEmpty():
        return unique_docs
    keyed_rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("row.text"))
    deduplicated = (
        keyed_rows.join(broadcast_if_small(duplicated_canonical_keys), "document")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unique_docs.union(deduplicated.select("row.*"))
