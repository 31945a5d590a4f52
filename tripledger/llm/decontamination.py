"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps the minimum hash of each
sliding window. Identical windows select the same hash, so no shared window is missed. Adjacent windows usually
select the same hash too: with the defaults, two in seven word positions start a fingerprint.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.frames import (
    document_key,
    let,
    skew_safe_join,
    materialize,
    without,
)
from tripledger.llm.words import ascii_words, word_count
from tripledger.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
GRAM_WORDS = 5


def _sliding_aggregate(
    values: Column, width: int, agg_func: Callable[..., Column]
) -> Column:
    """Apply ``agg_func`` to each sliding window of ``width`` elements.

    The array must have at least ``width`` elements, and is returned unchanged if ``width`` is 1. Elements are
    accessed by index because slicing each window is several times more expensive.
    """

    def aggregate_windows(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values) - width)
        return F.transform(
            starts,
            lambda start: agg_func(
                *(F.get(values, start + offset) for offset in range(width))
            ),
        )

    return let(values, aggregate_windows) if width > 1 else values


def _fingerprint_runs(minima: Column) -> Column:
    """Run-length encode window minima as ``fingerprint``, start index (``first``) and run length (``windows``)."""
    indices = F.sequence(F.lit(0), F.size(minima))
    run_bounds = F.filter(
        indices, lambda i: ~F.get(minima, i).eqNullSafe(F.get(minima, i - 1))
    )

    def build_runs(bounds: Column) -> Column:
        def build_run(start: Column, run_idx: Column) -> Column:
            run_length = bounds[run_idx + 1] - start
            return F.struct(
                minima[start].alias("fingerprint"),
                start.alias("first"),
                run_length.alias("windows"),
            )

        return F.transform(F.slice(bounds, 1, F.size(bounds) - 1), build_run)

    return let(run_bounds, build_runs)


def winnow(texts: DataFrame, widths: Collection[int], gram_words: int) -> DataFrame:
    """Replace ``words`` with one row per selected ``fingerprint``, using the smallest of ``widths`` as window size.

    Each row represents a run of ``windows`` consecutive windows starting at word ``first``. Its ``context`` starts
    at that word and contains enough words to extend each window to the largest width.
    """
    words, min_width = F.col("words"), min(widths)
    ngram_size = min(gram_words, min_width)
    ngram_hashes = _sliding_aggregate(
        F.transform(words, lambda word: F.xxhash64(word)), ngram_size, F.xxhash64
    )
    runs = let(
        _sliding_aggregate(ngram_hashes, min_width - ngram_size + 1, F.least),
        _fingerprint_runs,
    )
    # Rows exploded from a precomputed column share the source row's words, whereas exploding an expression would copy
    # the full text for each row. Using inline_outer stops Spark from inferring a filter that recomputes the column.
    exploded = texts.withColumn(
        "runs", F.when(F.size(words) >= min_width, runs)
    ).select("*", F.inline_outer("runs"))
    context = F.slice(words, F.col("first") + 1, F.col("windows") + (max(widths) - 1))
    return (
        exploded.filter("fingerprint is not null")
        .withColumn("context", context)
        .drop("words", "runs")
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into its windows of ``width`` words, adding ``start``, ``end`` and ``window`` text."""
    offset, width = F.col("step"), F.col("width")
    exploded = fingerprints.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    start = F.col("first") + offset
    text = F.array_join(F.slice("context", offset + 1, width), " ")
    complete_windows = exploded.filter(offset + width <= F.size("context"))
    return complete_windows.withColumns(
        {"start": start, "end": start + width, "window": text}
    )


def _shared_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each benchmark ``window``'s matches (``document``, ``start``, ``end``) and its ``item_id`` mapping."""
    words = ascii_words(F.col("text")).alias("words")
    item_width = F.least(word_count(F.col("text")), F.lit(window_words)).cast("int")
    items = benchmark.select("item_id", words, item_width.alias("width"))
    short_widths = (
        items.select("width")
        .filter(F.col("width").between(1, window_words - 1))
        .distinct()
    )
    texts = documents.select(document_key().alias("document"), words)
    matches, window_items = [], []
    for widths in filter(
        None, ([window_words], [width for (width,) in short_widths.collect()])
    ):
        windows = _expand_to_windows(
            winnow(items.filter(F.col("width").isin(widths)), widths, gram_words)
        )
        windows = materialize(
            windows.select("fingerprint", "width", "window", "item_id").distinct()
        )
        benchmark_fingerprints = broadcast_if_small(
            windows.select("fingerprint", "width").distinct()
        )
        candidates = winnow(texts, widths, gram_words).join(
            benchmark_fingerprints, "fingerprint"
        )
        benchmark_windows = broadcast_if_small(windows.select("window").distinct())
        confirmed = _expand_to_windows(candidates).join(
            benchmark_windows, "window", "left_semi"
        )
        matches.append(confirmed.select("document", "start", "end", "window"))
        window_items.append(windows.select("window", "item_id"))
    return reduce(DataFrame.union, matches), reduce(DataFrame.union, window_items)


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal ``spans``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        matches.select("document", "start", "end")
        .distinct()
        .withColumn("gap", F.col("start") > prev_max_end)
    )
    spans = flagged.withColumn("span", F.count_if("gap").over(window_spec)).groupBy(
        "document", "span"
    )
    bounds = spans.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
            "bounds"
        )
    )
    return bounds.groupBy("document").agg(
        F.array_sort(F.collect_list("bounds")).alias("spans")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``spans`` that match ``benchmark`` and their ``item_ids``.

    Every occurrence of ``window_words`` consecutive words from an item is found and verified by exact match.
    Shorter items count as a single window, and together add one extra corpus scan. Spans are zero-based word
    offsets with an exclusive ``end``, and are never adjacent. Texts are not shuffled as long as the benchmark is
    small enough to broadcast.

    Null and empty texts have no words, and clean documents get empty arrays. Items with a null id produce spans
    but are omitted from ``item_ids``. Duplicate items count once; duplicate documents are all returned. Cost is
    linear in text length. Other columns are ignored, an empty benchmark matches nothing, and empty input returns
    an empty result.
    """
    matches, window_items = _shared_windows(
        documents, benchmark, window_words, gram_words
    )
    matches = materialize(matches)
    matched_items = skew_safe_join(
        matches.select("document", "window").distinct(),
        window_items,
        "window",
        "document",
    )
    item_ids = matched_items.groupBy("document").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = documents.select(
        document_key().alias("document"), word_count(F.col("text")).alias("n_words")
    )
    return word_counts.join(
        _merge_into_spans(matches).join(item_ids, "document"), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a span, preserving all columns."""
    matches, _ = _shared_windows(documents, benchmark, window_words, gram_words)
    return without(documents, matches)
