"""Duplicate detection is exact and does not shuffle unique trips."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import NAN, feed_row, create_df
from tripledger.audits.duplicates import find_duplicate_trips
from tripledger.operators import row_sets
from tripledger.schemas import RAW_COLUMNS, SOURCE_SCHEMA
from tripledger.session import setting

UNIQUE_ROWS = [feed_row(minutes=minutes) for minutes in range(100, 1100)]


def count_shuffled_trips(plan):
    """Count the full trip rows written by the Exchange nodes of an executed plan."""
    child_total = sum(
        count_shuffled_trips(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    is_trip_shuffle = plan.nodeName() == "Exchange" and plan.output().size() >= len(
        RAW_COLUMNS
    )
    return child_total + (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_trip_shuffle else 0
    )


def test_shuffles_only_duplicates_after_partial_aggregation(spark):
    duplicate_rows = [feed_row(fare_amount=10.0), feed_row(fare_amount=10.25)] * 125
    with setting(spark, "spark.sql.adaptive.enabled", False):
        groups_df = find_duplicate_trips(
            create_df(
                spark, duplicate_rows + UNIQUE_ROWS + duplicate_rows, SOURCE_SCHEMA
            ).coalesce(2)
        )
        assert [
            (group.copies, group.fare_variants) for group in groups_df.collect()
        ] == [(500, 2)]
    assert count_shuffled_trips(groups_df._jdf.queryExecution().executedPlan()) == 2


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["own hashes", "one hash for all"]
)
def test_nulls_zeros_and_strings_are_compared_by_value(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(row_sets, "row_hash", lambda *_: F.xxhash64("mta_tax"))
    rows = [
        *(feed_row(vendorid=2, fare_amount=fare) for fare in (None, NAN)),
        *(feed_row(vendorid=3, fare_amount=fare) for fare in (0.0, -0.0, -0.25, 0.5)),
        *(feed_row(vendorid=4, tip_amount=tip) for tip in (0.0, -0.0)),
        *(
            feed_row(vendorid=5, store_and_fwd_flag=flag)
            for flag in ("N", "n", "N ", "", None)
        ),
        *(feed_row(vendorid=6, file_month=month) for month in ("2021-03", "2021-04")),
        *[{"file_month": "2021-03"}] * 3,
    ]
    groups_df = find_duplicate_trips(
        create_df(spark, UNIQUE_ROWS + rows, SOURCE_SCHEMA)
    )
    expected = [(2, 2, 1), (3, 3, 2), (4, 2, 1), (None, 3, 1)]
    assert_same_rows(groups_df.select("vendor_id", "copies", "fare_variants"), expected)


@pytest.mark.parametrize("rows", [[], UNIQUE_ROWS], ids=["no trips", "no repeats"])
def test_returns_no_groups_without_duplicates(spark, rows):
    assert find_duplicate_trips(create_df(spark, rows, SOURCE_SCHEMA)).collect() == []


def test_overflow_raises_even_for_unique_trip(spark):
    with pytest.raises(Exception, match="Integer overflow in fare_amount"):
        find_duplicate_trips(
            create_df(spark, [*UNIQUE_ROWS, feed_row(fare_amount=1e12)], SOURCE_SCHEMA)
        ).collect()
