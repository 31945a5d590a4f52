"""Tests for column expressions and the load calendar."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import at, create_df, raw_row, values
from tripledger.audits.duplicates import with_row_key
from tripledger.functions.measures import duration_minutes, pickup_load_day
from tripledger.functions.numbers import round_half_away
from tripledger.functions.times import strict_date, strict_time
from tripledger.schedule import (
    ONE_DAY,
    YEAR_2021,
    Interval,
    Schedule,
    in_intervals,
    stretches,
)
from tripledger.schemas import DOUBLE, PICKUP, TEXT, schema_of
from tripledger.session import create_local_dataframe, setting


def apply_column_function(spark, function, inputs, data_type):
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], schema_of(value=data_type)
    )
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_rounds_half_away_from_zero(spark):
    numbers = [n / 4 for n in range(-20, 21)] + [
        12.49,
        0.49999999999999994,
        2147483646.5,
        2.0**52 - 0.5,
        2.0**52 + 1,
    ]
    expected = [
        float(Decimal(number).to_integral_value(ROUND_HALF_UP)) for number in numbers
    ]
    assert apply_column_function(spark, round_half_away, numbers, DOUBLE) == expected


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2021-2-01",
        " 2021-02-01",
        "2021-02-01\n",
        "0000-01-01",
        "２021-02-01",
        None,
    ]
    assert (
        apply_column_function(spark, strict_date, date_strings, TEXT)
        == [date(2020, 2, 29)] + [None] * 7
    )


def test_strict_time_parses_only_valid_timestamps_in_exact_format(spark):
    time_strings = [
        "02:30:00",
        "24:00:00",
        "23:59:60",
        "2:30:00",
        "02:30",
        "02:30:00.5",
        "02:30:00Z",
    ]
    parsed = apply_column_function(
        spark,
        strict_time,
        [f"2021-03-14 {time_string}" for time_string in time_strings],
        TEXT,
    )
    assert parsed == [at("2021-03-14 02:30")] + [None] * 6


def test_durations_preserve_sign_and_microseconds_and_ignore_dst(spark):
    minutes = [
        -40_000_000,
        -10.125,
        -1 / 60_000_000,
        0,
        1 / 60_000_000,
        90,
        40_000_000.25,
    ]
    trips_df = create_df(
        spark, [raw_row("2021-03-14 01:30", duration) for duration in minutes]
    )
    assert values(
        trips_df.select(duration_minutes().alias("minutes")), "minutes"
    ) == pytest.approx(minutes, 1e-14, 0)


def test_interval_starts_at_exactly_23_00(spark):
    trips_df = create_df(
        spark,
        map(
            raw_row,
            [
                "2021-03-01 22:59:59.999999",
                "2021-03-01 23:00",
                "2021-03-02 00:00",
                None,
            ],
        ),
    )
    days = values(trips_df.select(pickup_load_day().alias("day")), "day")
    assert days == [None, date(2021, 2, 28), date(2021, 3, 1), date(2021, 3, 1)]


def test_year_has_365_intervals_in_12_months(spark):
    assert YEAR_2021.span == Interval(at("2021-01-01 23:00"), at("2022-01-01 23:00"))
    assert values(YEAR_2021.calendar(spark), "load_day") == YEAR_2021.days()
    assert (len(YEAR_2021.days()), len(YEAR_2021.months())) == (365, 12)


def test_rejects_reversed_schedules_and_time_zone_aware_intervals():
    with pytest.raises(ValueError, match="before it starts"):
        Schedule(date(2021, 1, 2), date(2021, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        Interval(datetime(2021, 1, 1, tzinfo=UTC), datetime(2021, 1, 2, tzinfo=UTC))


def test_consecutive_days_merge_into_date_ranges():
    date_ranges = stretches(date(2021, 1, day) for day in (9, 1, 2, 3, 5, 8))
    assert [
        (date_range.first_day.day, date_range.last_day.day)
        for date_range in date_ranges
    ] == [(1, 3), (5, 5), (8, 9)]


def test_null_load_day_matches_only_null_and_out_of_range_pickups(spark):
    trips_df = create_df(
        spark,
        map(
            raw_row,
            [
                None,
                "1965-01-01",
                "9999-12-31 23:30",
                "2021-03-02 10:00",
                "2021-03-03 10:00",
            ],
        ),
    )

    def collect_pickups(*days):
        return values(trips_df.filter(in_intervals(F.col(PICKUP), days)), PICKUP)

    assert collect_pickups(None) == [None, at("9999-12-31 23:30")]
    assert collect_pickups(date(1964, 12, 31)) == [at("1965-01-01")]
    assert collect_pickups(date(2021, 3, 1)) == [at("2021-03-02 10:00")]
    assert collect_pickups() == []


@pytest.mark.parametrize(
    "step", [1, 2, 400], ids=["one stretch", "scattered days", "a few stretches"]
)
def test_in_intervals_matches_exactly_the_selected_days(spark, step):
    days = Schedule(date(2019, 1, 1), date(2022, 12, 31)).days()
    bounds = {
        day: [at(f"{day} 23:00"), at(f"{day + ONE_DAY} 22:59:59.999999")]
        for day in days
    }
    trips_df = create_df(
        spark,
        [raw_row(None), *(raw_row(bound) for day in days for bound in bounds[day])],
    )
    predicate = in_intervals(F.col(PICKUP), days[5:-5:step])
    assert values(trips_df.filter(predicate), PICKUP) == [
        bound for day in days[5:-5:step] for bound in bounds[day]
    ]
    assert trips_df.filter(predicate.isNull()).isEmpty()


def test_row_keys_differ_if_and_only_if_rows_differ(spark):
    distinct_rows = [
        raw_row(),
        raw_row("2021-03-02 10:00:00.000001"),
        *(raw_row(store_and_fwd_flag=flag) for flag in ("n", "N ", "", "null", None)),
        raw_row(extra=None),
        raw_row(mta_tax=None),
        raw_row(trip_period="a|1|2.0|1|b", store_and_fwd_flag="c"),
        raw_row(trip_period="a", store_and_fwd_flag="b|1|2.0|1|c"),
        {},
    ]
    keys = values(
        with_row_key(
            create_df(
                spark, [*distinct_rows, raw_row(), raw_row(tolls_amount=-0.0), {}]
            )
        ),
        "row_key",
    )
    assert len(set(keys)) == len(distinct_rows)
    assert all(len(key) == 32 and set(key) <= set("0123456789abcdef") for key in keys)


def test_row_keys_ignore_session_time_zone(spark):
    def compute_keys():
        return values(
            with_row_key(create_df(spark, [raw_row("2021-03-14 02:30")])), "row_key"
        )

    expected = compute_keys()
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        assert compute_keys() == expected
