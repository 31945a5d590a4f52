"""Sequence packing: bin-pack document pieces into as few training sequences as possible."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.bin_search import best_fit_decreasing, improve_by_swaps
from tripledger.llm.frames import materialize

SHARD_PIECES = 16_384


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard. A sequence's id is its first piece's ``serial``, so shards need no coordination."""
    shard = shard.sort_by("serial")
    row_ids = shard["serial"].to_numpy()
    lengths = shard["length"].to_numpy()
    bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    row_ids = row_ids[order]
    lengths = lengths[order]
    bin_starts = np.searchsorted(bins[order], bins[order])
    offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "serial": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def pack(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Pieces that fill a whole sequence skip the shuffle. Shorter pieces are hash-partitioned into shards of about
    ``shard_pieces`` rows, so each shard reflects the corpus's length distribution. Each shard is packed with
    best-fit decreasing, then refined by local search over moves and swaps. The search receives only lengths,
    never token ids.

    Duplicate rows are packed separately, equal lengths are packed in input order, and empty input produces no
    sequences. Rows whose length is null, below 1 or above ``capacity`` are kept with a null ``sequence_id`` and
    ``offset``. All other columns are preserved.
    """
    row = F.col("row")
    length = F.col("row.length").cast("long")
    with_ids = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    is_short = length.between(1, capacity - 1).eqNullSafe(True)
    short_pieces = with_ids.filter(is_short)
    num_shards = max(1, math.ceil(short_pieces.count() / shard_pieces))
    assignments = (
        short_pieces.select(
            "serial",
            length.alias("length"),
            F.pmod(F.xxhash64("serial"), F.lit(num_shards)).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "serial long, sequence_id long, offset long",
        )
    )
    passthrough = with_ids.filter(~is_short).withColumns(
        {
            "sequence_id": F.when(length == capacity, F.col("serial")),
            "offset": F.when(length == capacity, 0),
        }
    )
    packed_row = row.withField("sequence_id", F.col("sequence_id")).withField(
        "offset", F.col("offset")
    )
    return (
        short_pieces.join(assignments, "serial")
        .unionByName(passthrough)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``offsets``, total ``length`` and concatenated ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    assigned_pieces = packed.filter(F.col("sequence_id").isNotNull())
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
