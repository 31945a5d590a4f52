"""Corpus-wide deduplication of lines, paragraphs and passages by grouping on their digests."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripledger.llm.frames import document_key, skew_safe_join, materialize
from tripledger.llm.units import UnitHasher, UnitConfig
from tripledger.operators.joins import broadcast_if_small

_PRECEDENCE_COLUMNS = ("rank", "doc_id", "text_hash")
_UNIT_SCHEMA = "start int, end int, echo int, echoed boolean, stretch boolean, weight int, digest binary"
_CONTEXT_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "ended": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed": _SPANS_TYPE, "flagged": _SPANS_TYPE}
)
_WORD_CHARACTER = re.compile(r"[^\W_]")


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], units: UnitConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per unit occurrence. ``echo`` marks duplicates within a batch, and ``echoed`` their originals.

    ``echo`` is a salt against skew: unique for each duplicate in the batch and 0 otherwise. A very frequent line
    thus sends one row per batch to its digest's window partition, and its other rows are distributed evenly. A line
    whose total weight in the batch is below ``min_words`` is not salted, so its few rows can be counted corpus-wide.
    """
    hasher = UnitHasher(units)
    for batch in batches:
        keys = batch.select(_PRECEDENCE_COLUMNS)
        row_keys = keys.to_pylist()
        first_by_digest = {}
        previous_key = None
        digests, occurrences = [], []
        for row in pc.sort_indices(
            keys, [(name, "ascending") for name in _PRECEDENCE_COLUMNS]
        ).to_pylist():
            if row_keys[row] == previous_key:
                continue
            previous_key = row_keys[row]
            for digest, start, end, is_shingle, weight in hasher.digests(
                batch["text"][row].as_py() or ""
            ):
                first_index, first_row, first_end = first_by_digest.setdefault(
                    digest, (len(digests), row, end)
                )
                if first_index < len(digests) and first_row == row:
                    # In periodic text a duplicate can overlap the first occurrence, which must be preserved.
                    start = max(start, first_end)
                occurrences += row, start, end, first_index, is_shingle, weight
                digests.append(digest)
        rows, starts, ends, first_indices, shingle_flags, weights = (
            np.array(occurrences, np.int32).reshape(-1, 6).T
        )
        indices = np.arange(len(digests), dtype=np.int32)
        counts = np.bincount(first_indices)[first_indices]
        meets_threshold = counts * weights >= units.min_words
        columns = {
            "start": starts,
            "end": ends,
            "echo": np.where(meets_threshold & (first_indices < indices), indices, 0),
            "echoed": (first_indices == indices) & (counts > 1),
            "stretch": shingle_flags > 0,
            "weight": np.where(meets_threshold, units.min_words, weights),
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(
            [*keys.take(rows).columns, *columns.values()],
            [*_PRECEDENCE_COLUMNS, *columns],
        )


def _find_duplicate_units(texts: DataFrame, units: UnitConfig) -> DataFrame:
    """Return the occurrences of duplicated units, marking all but the first as ``surplus``.

    ``weight`` is the total over all of the unit's occurrences in the corpus, capped at ``min_words``.
    """
    flattened = texts.select(
        *(f"document.{name}" for name in _PRECEDENCE_COLUMNS), "text"
    )
    schema = f"{flattened.drop('text').schema.toNullable().toDDL()}, {_UNIT_SCHEMA}"
    digest_window = Window.partitionBy("digest", "echo")
    ordered_window = digest_window.orderBy(
        *map(F.asc_nulls_last, _PRECEDENCE_COLUMNS), "start"
    )
    weight = F.least(
        F.max(F.col("turn").cast("long") * F.col("weight")).over(digest_window),
        F.lit(units.min_words),
    )
    return (
        flattened.mapInArrow(partial(_extract_occurrences, units=units), schema)
        .withColumns(
            {
                "turn": F.dense_rank().over(ordered_window),
                "followed": F.lead("end").over(ordered_window).isNotNull(),
            }
        )
        .withColumn("surplus", (F.col("echo") > 0) | (F.col("turn") > 1))
        .where("surplus or echoed or followed")
        .withColumn("document", F.struct("doc_id", "text_hash", "rank"))
        .select(
            "document",
            "start",
            "end",
            "stretch",
            "digest",
            "surplus",
            weight.cast("int").alias("weight"),
        )
    )


def _find_boundary_shingles(
    texts: DataFrame, duplicate_units: DataFrame, units: UnitConfig
) -> DataFrame:
    """Return the duplicate shingles that start or end a run, with the context of their first occurrence.

    ``before`` and ``after`` hold the context words. ``floor`` is the lowest offset at which a removal may start,
    which protects a first occurrence in the same document.
    """

    @F.arrow_udf(
        "array<struct<digest: binary, ended: int, before: binary, after: binary>>"
    )
    def extract_contexts(texts: pa.Array, shingles: pa.Array) -> pa.Array:
        hasher, results = UnitHasher(units), []
        for text, doc_shingles in zip(texts, shingles, strict=True):
            get_context = partial(
                hasher.words(text.as_py()).margins, reach=units.margin_words
            )
            results.append(
                [
                    (
                        shingle["digest"],
                        shingle["end"],
                        *get_context(shingle["start"], shingle["end"]),
                    )
                    for shingle in doc_shingles.as_py()
                ]
            )
        return pa.array(results, pa.list_(_CONTEXT_TYPE))

    doc_window = Window.partitionBy("document").orderBy("end")
    is_enclosed = (F.lag("end").over(doc_window) > F.col("start")) & (
        F.lead("start").over(doc_window) < F.col("end")
    )
    duplicate_shingles = duplicate_units.where("surplus and stretch").withColumn(
        "enclosed", is_enclosed
    )
    boundary_shingles = materialize(duplicate_shingles.where("enclosed is not true"))
    first_occurrences = materialize(
        duplicate_units.where("not surplus").join(
            boundary_shingles.select("digest").distinct(), "digest"
        )
    )
    shingles_by_doc = first_occurrences.groupBy("document").agg(
        F.collect_set(F.struct("digest", "start", "end")).alias("stretches")
    )
    contexts = materialize(
        texts.join(
            broadcast_if_small(shingles_by_doc.select("document")),
            "document",
            "left_semi",
        )
        .join(shingles_by_doc, "document")
        .select(
            F.col("document").alias("origin"),
            F.inline_outer(extract_contexts("text", "stretches")),
        )
        .distinct()
    )
    min_start = (
        F.when(F.col("origin") == F.col("document"), F.col("ended"))
        .otherwise(0)
        .alias("floor")
    )
    with_context = skew_safe_join(boundary_shingles, contexts, "digest", "document")
    return with_context.select(
        "document", "start", "end", "weight", "before", "after", min_start
    )


def _resolve_span_bounds(
    text: str, spans: list[dict], hasher: UnitHasher, reach: int
) -> Iterator[tuple[int, int, int]]:
    words = None
    for span in spans:
        if span["floor"] is None:
            yield span["start"], span["end"], span["weight"]
        else:
            words = words or hasher.words(text)
            start, end = words.widened(
                span["start"], span["end"], reach, (span["before"], span["after"])
            )
            yield max(start, span["floor"]), end, span["weight"]


def _group_adjacent_spans(
    text: str, bounds: Iterable[tuple[int, int, int]]
) -> Iterator[list[tuple[int, int, int]]]:
    """Group duplicate spans into runs with no words between them. A span sorts before any span it contains."""
    run, max_end = [], 0
    for start, end, weight in sorted(bounds, key=lambda span: (span[0], -span[1])):
        if run and _WORD_CHARACTER.search(text, max_end, start):
            yield run
            run = []
        run.append((start, end, weight))
        max_end = max(max_end, end)
    yield run


def _remove_spans(
    text: str | None, spans: list[dict] | None, hasher: UnitHasher, units: UnitConfig
) -> tuple[str | None, list[tuple[int, int]], list[tuple[int, int]]]:
    if not spans:
        return text, [], []
    merged: list[tuple[int, int]] = []
    flagged = []
    for run in _group_adjacent_spans(
        text, _resolve_span_bounds(text, spans, hasher, units.margin_words)
    ):
        meets_threshold = sum(weight for *_, weight in run) >= units.min_words
        for start, end, weight in run:
            if merged and end <= merged[-1][1]:
                continue
            if not (meets_threshold and weight):
                flagged.append((start, end))
            elif merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], end
            else:
                merged.append((start, end))
    offsets = [0, *(offset for span in merged for offset in span), len(text)]
    return (
        "".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ),
        merged,
        flagged,
    )


def remove_duplicate_spans(
    documents: DataFrame,
    units: UnitConfig = UnitConfig(),
    rank: Column | None = None,
    flag_kept: bool = False,
) -> DataFrame:
    """Keep the first occurrence of each unit in the corpus and remove the others from ``text``.

    Occurrences are ordered by ``rank`` (such as a crawl date), then ``doc_id``, nulls last, then position. The
    ``removed`` column lists the removed spans as half-open [``start``, ``end``) character offsets into the original
    text. Duplicate lines are removed whole. A run of duplicate shingles is extended word by word at each end while
    the text matches that end shingle's first occurrence, so a copied passage leaves no fragments.

    A duplicate line is kept only if it has no words (such as a row of dashes), or if it is short, rare and not
    adjacent to other duplicates, as defined by ``UnitConfig``. With ``flag_kept``, the ``flagged`` column lists
    those lines in the same format as ``removed``.

    Every row is returned with its other columns, even if all of its text is removed. Null and empty texts are
    unchanged, and long texts are searched in full. Duplicate rows count as one document and get the same result.
    Different texts with the same rank and id are ordered by hash. Empty input produces empty output.
    """
    key = (
        document_key()
        .withField("rank", F.lit(0) if rank is None else rank)
        .alias("document")
    )
    texts = documents.select(key, "text")
    duplicate_units = materialize(_find_duplicate_units(texts, units))
    removal_candidates = duplicate_units.where("surplus").select(
        "document", "start", "end", "weight"
    )
    removal_candidates = removal_candidates.unionByName(
        _find_boundary_shingles(texts, duplicate_units, units), allowMissingColumns=True
    )
    span = F.struct("start", "end", "weight", "before", "after", "floor")
    spans = removal_candidates.groupBy("document").agg(
        F.collect_set(span).alias("spans")
    )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def apply_removals(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remove_from_text = partial(_remove_spans, hasher=UnitHasher(units), units=units)
        return pa.array(
            [
                remove_from_text(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans, strict=True)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    rows_with_spans = documents.select(key, F.struct("*").alias("row")).join(
        spans, "document", "left"
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("cut.text"))
        .withField("removed", F.col("cut.removed"))
    )
    if flag_kept:
        updated_row = updated_row.withField("flagged", F.col("cut.flagged"))
    return (
        rows_with_spans.withColumn("cut", apply_removals("row.text", "spans"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
