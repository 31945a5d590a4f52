"""Approximate aggregates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.compare import collect_rows, run_sql
from tripledger.reports import queries
from tripledger.sql_parts import DURATION, PICKUP_DATE


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_first_column(sql, data_dir):
    """Run a query and map each first-column value to a list of tuples of the remaining columns."""
    groups = defaultdict(list)
    for key, *rest in collect_rows(run_sql(sql, data_dir)):
        groups[key].append(tuple(rest))
    return dict(groups)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_trips(spark, data_dir):
    key_columns = "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
    trips_by_month = group_by_first_column(
        f"SELECT file_month, {key_columns} FROM source_trips", data_dir
    )
    trips_by_month[None] = [trip for trips in trips_by_month.values() for trip in trips]
    estimates = collect_rows(queries.approx_distinct_trips(spark, data_dir))
    assert len(estimates) == len(trips_by_month)
    for month, row_count, estimate in estimates:
        assert (row_count, estimate) == (
            len(trips_by_month[month]),
            approx_count(len(set(trips_by_month[month]))),
        )
        assert estimate <= row_count


def test_quantiles(spark, data_dir):
    trips_by_period = group_by_first_column(
        f"SELECT trip_period, {DURATION}, fare_amount, trip_distance FROM raw_trip_data",
        data_dir,
    )
    sorted_values = {
        (period, measure): sorted(value for value in column if value is not None)
        for period, trips in trips_by_period.items()
        for measure, column in zip(
            ("duration", "fare", "distance"), zip(*trips, strict=True), strict=True
        )
    }
    estimates = {
        tuple(row[:3]): row[3:]
        for row in collect_rows(queries.approx_monthly_quantiles(spark, data_dir))
    }
    assert set(estimates) == {
        (*key, pct)
        for key, values in sorted_values.items()
        if values
        for pct in (50, 90, 99)
    }
    for (period, measure, pct), (count, value) in estimates.items():
        values, target_rank, tolerance = (
            sorted_values[period, measure],
            count * pct / 100,
            0.002 * count + 1,
        )
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
        assert (
            estimates[period, measure, 50][1]
            <= value
            <= estimates[period, measure, 99][1]
        )


def test_rolling_routes(spark, data_dir):
    trips_sql = f"SELECT {PICKUP_DATE} AS date, pu_location_id, do_location_id FROM raw_trip_data"
    routes_by_day = group_by_first_column(
        f"FROM ({trips_sql}) WHERE COLUMNS(*) IS NOT NULL", data_dir
    )
    estimates = collect_rows(queries.approx_rolling_routes(spark, data_dir))
    assert len(estimates) == len(routes_by_day)
    for day, *counts in estimates:
        window_routes = set().union(
            *(
                routes_by_day.get(day - timedelta(days=offset), [])
                for offset in range(28)
            )
        )
        assert counts == [
            len(routes_by_day[day]),
            approx_count(len(set(routes_by_day[day]))),
            approx_count(len(window_routes)),
        ]
