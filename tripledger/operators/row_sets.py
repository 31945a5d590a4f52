"""Compare sets of trips that have no primary key, using null-safe equality on all columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.digests import row_hash
from tripledger.schemas import DROPOFF, PICKUP, RAW_COLUMNS

# Must be a power of two. With ten million incoming trips, the false positive rate is about 5%.
FILTER_WORDS = 2**20


def count_copies(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each distinct trip's occurrences in ``incoming`` (``offered_copies``) and ``stored`` (``stored_copies``).

    A single aggregation replaces two deduplications and a full outer join. Partial aggregation combines
    duplicates before the shuffle, so a heavily duplicated row can't overload a task.
    """
    tagged_dfs = [
        df.select(*RAW_COLUMNS, F.lit(is_incoming).alias("is_offered"))
        for df, is_incoming in ((incoming, True), (stored, False))
    ]
    return (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.count_if(F.col("is_offered")).alias("offered_copies"),
            F.count_if(~F.col("is_offered")).alias("stored_copies"),
        )
    )


def possible_matches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return all stored trips that match an incoming trip, possibly with false positives.

    A Bloom filter on the incoming trip times excludes most non-matches from the next shuffle. It is a fixed-size
    table of 64-bit words, so it can always be broadcast; a larger input only raises the false positive rate.
    """
    return _filter_by_times(incoming, stored, "left_semi")


def definite_non_matches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored trips excluded by ``possible_matches``. None has the same times as an incoming trip."""
    return _filter_by_times(incoming, stored, "left_anti")


def possible_duplicates(trips: DataFrame) -> DataFrame:
    """Return all duplicated trips, possibly with false positives. Only the row hashes are shuffled.

    Hashes that occur more than once populate a fixed-size Bloom filter, as in ``possible_matches``.
    """
    hashed = trips.withColumn("trip_hash", row_hash(*RAW_COLUMNS))
    duplicate_hashes = hashed.groupBy("trip_hash").count().filter(F.col("count") > 1)
    # A trip matches at most one filter word. A semi join would return the same rows but recompute the hash on each use.
    return _filter_by_hash(
        duplicate_hashes, hashed, F.col("trip_hash"), "inner"
    ).select(*trips.columns)


def _filter_by_times(incoming: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    return _filter_by_hash(incoming, stored, F.xxhash64(PICKUP, DROPOFF), how)


def _filter_by_hash(
    build_side: DataFrame, probe_side: DataFrame, digest: Column, how: str
) -> DataFrame:
    # Use a bitmask because modulo is nullable, and Spark's null check would recompute the digest in the scan.
    word_index = F.shiftrightunsigned(digest, 32).bitwiseAND(FILTER_WORDS - 1)
    bit_positions = [
        F.shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = build_side.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = [
        word_index == F.col("filter_word"),
        mask.bitwiseAND(F.bitwise_not("filter_bits")) == 0,
    ]
    return probe_side.join(F.broadcast(bloom_filter), might_contain, how)


def find_new_trips(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming trips that are not already stored."""
    row_counts = count_copies(incoming, possible_matches(incoming, stored))
    return row_counts.filter(F.col("stored_copies") == 0).select(*RAW_COLUMNS)
