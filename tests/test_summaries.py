"""Test the daily and monthly summary aggregations."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import create_df, raw_row, values
from tripledger.operators.summaries import DAILY, MONTHLY, summarize
from tripledger.sources.datasets import read_raw_trips

COLUMNS = ("payment_type", "passenger_count", "fare_amount", "tip_amount")
FEE_COLUMNS = ("improvement_surcharge", "congestion_surcharge", "airport_fee")
FIVE_TRIPS = [
    raw_row(
        "2021-03-02 10:00",
        minutes,
        **dict(zip(COLUMNS + FEE_COLUMNS, column_values, strict=True))
    )
    for minutes, *column_values in [
        (10, 1, 1, 10, 0, 0.3, 2.5, 0),
        (20, 1, 2, 12, 2, 0.3, None, 1.25),
        (-10, 2, None, 8, None, 0.3, 2.5, None),
        (30, 2, 3, -5, 1, 0.3, 0, 0),
        (0.5, None, 0, 20, 0, None, 2.5, -1.25),
    ]
]
PASSENGER_OVERFLOW_ROWS = [raw_row(passenger_count=2**31 - 1), raw_row()]


@pytest.mark.parametrize(
    ("grain", "key"), [(DAILY, date(2021, 3, 2)), (MONTHLY, "2021-03")]
)
def test_tied_payment_types_each_produce_row_with_full_totals(spark, grain, key):
    expected = [
        (key, 5, 50.5, 10.1, 6, 1.5, 45, 9, 2, 3, 0.75, 5.9, payment_type, 1, 0)
        for payment_type in (1, 2)
    ]
    assert_same_rows(summarize(create_df(spark, FIVE_TRIPS), grain), expected)


def test_null_can_be_the_most_frequent_payment_type(spark):
    trips = create_df(
        spark, [raw_row(payment_type=payment_type) for payment_type in (None, None, 1)]
    )
    assert_same_rows(
        summarize(trips, DAILY).select("num_trips", "most_payment_type"), [(3, None)]
    )


def test_null_pickups_aggregate_to_one_row_with_null_payment_type(spark):
    trips = create_df(
        spark, [raw_row(None, payment_type=payment_type) for payment_type in (1, 2)]
    )
    assert_same_rows(
        summarize(trips, DAILY).select("date", "num_trips", "most_payment_type"),
        [(None, 2, None)],
    )


def test_null_values_produce_null_totals_and_zero_counts(spark):
    expected = [
        (
            None,
            1,
            None,
            None,
            None,
            None,
            None,
            None,
            0,
            None,
            None,
            None,
            None,
            0,
            None,
        )
    ]
    assert_same_rows(summarize(create_df(spark, [{}]), MONTHLY), expected)


def test_monthly_summary_groups_by_trip_period(spark):
    trips = create_df(
        spark, [raw_row("2021-02-01 00:30"), raw_row("2021-07-04", trip_period="trial")]
    )
    assert values(summarize(trips, MONTHLY), "date") == ["2021-01", "trial"]


def test_summary_is_independent_of_row_order_and_partitioning(spark, awkward_data):
    trips = read_raw_trips(spark, awkward_data)
    shuffled_trips = trips.repartition(13).sortWithinPartitions(F.rand(seed=1))
    assert_same_rows(summarize(shuffled_trips, DAILY), summarize(trips, DAILY))
