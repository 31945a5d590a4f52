"""Duplicate detection and candidate key profiling for a feed with no primary key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.digests import row_md5
from tripledger.functions.logic import all_not_null
from tripledger.operators.chains import sessionize
from tripledger.operators.conform import align_schema, conform
from tripledger.operators.row_sets import possible_duplicates
from tripledger.schemas import DROPOFF, PICKUP, RAW_COLUMNS, RAW_SCHEMA, ROUTE

CLOCK_SHIFT_SECONDS = 5

# Ordered from widest to narrowest. Each candidate key is a subset of the previous one.
CANDIDATE_KEYS = {
    "whole_row": RAW_COLUMNS,
    "route": ("vendor_id", PICKUP, DROPOFF, *ROUTE),
    "times": ("vendor_id", PICKUP, DROPOFF),
    "pickup": ("vendor_id", PICKUP),
}
_KEY_METRICS = ("key_values", "repeated_values", "conflicting_values", "null_rows")


def with_row_key(raw: DataFrame) -> DataFrame:
    """Add ``row_key``, an MD5 surrogate key that two rows share if and only if they are identical."""
    return raw.withColumn("row_key", row_md5(RAW_SCHEMA))


def find_duplicate_trips(source: DataFrame) -> DataFrame:
    """Return conformed rows duplicated within a file, with the number of distinct unrounded fares for each."""
    trips = conform(
        align_schema(source).withColumn("exact_fare", F.col("fare_amount")),
        keep=["exact_fare"],
    )
    # The set stays small: a group's fares are all null or among the 100 cent values that round to one whole fare.
    # Adding zero normalizes -0.0 to 0.0 so they count as one value.
    fare_variants = F.greatest(
        F.size(F.collect_set(F.col("exact_fare") + 0.0)), F.lit(1)
    ).cast("long")
    candidates = possible_duplicates(trips)
    groups = candidates.groupBy(*RAW_COLUMNS).agg(
        F.count("*").alias("copies"), fare_variants.alias("fare_variants")
    )
    return groups.filter(F.col("copies") > 1)


def find_clock_shifted_duplicates(
    source: DataFrame, gap_seconds: int = CLOCK_SHIFT_SECONDS
) -> DataFrame:
    """Find trips that a meter resent with pickup times a few seconds apart, which exact deduplication misses."""
    match_keys = [
        "vendorid",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
    ]
    trips = source.select(*match_keys, PICKUP).dropna()
    first, last = F.col("first"), F.col("last")
    # Sorting is cheaper with the highest-cardinality key first.
    clusters = sessionize(
        trips, match_keys[::-1], PICKUP, gap_seconds, keep=first < last
    )
    return clusters.select(
        *match_keys, first.alias("first_pickup"), last.alias("last_pickup"), "row_count"
    )


def profile_candidate_keys(raw: DataFrame) -> DataFrame:
    """Count each candidate key's distinct values, duplicate values, values shared by differing rows, and null rows.

    The table is scanned once. Each candidate is rolled up from the previous, wider key, whose metrics are
    carried forward as partial sums.
    """
    row_count = F.col("rows")
    variants = F.col("variants")
    groups, prior_metric_cols = raw.withColumn("rows", F.lit(1)), []
    for candidate, keys in CANDIDATE_KEYS.items():
        groups = groups.groupBy(*keys).agg(
            F.sum(row_count).alias("rows"),
            (F.sum(variants) if prior_metric_cols else F.lit(1)).alias("variants"),
            *(F.sum(name).alias(name) for name in prior_metric_cols),
        )
        metrics = (
            F.lit(1),
            F.when(row_count > 1, 1),
            F.when(variants > 1, 1),
            F.when(~all_not_null(*keys), row_count),
        )
        metric_cols = [f"{candidate}_{metric}" for metric in _KEY_METRICS]
        groups = groups.withColumns(dict(zip(metric_cols, metrics, strict=True)))
        prior_metric_cols += metric_cols

    def sum_metrics(candidate: str) -> Column:
        sums = (
            F.zeroifnull(F.sum(f"{candidate}_{metric}")).alias(metric)
            for metric in _KEY_METRICS
        )
        return F.struct(F.lit(candidate).alias("candidate"), *sums)

    audit = groups.agg(
        F.array(*map(sum_metrics, CANDIDATE_KEYS)).alias("totals")
    ).select(F.inline("totals"))
    return audit.withColumn(
        "usable", (F.col("repeated_values") == 0) & (F.col("null_rows") == 0)
    )
