"""Operators that split large groups across tasks match the result of sorting each group as a whole."""

import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import at, create_df, raw_row
from tripledger.operators.chains import sessionize
from tripledger.operators.order_statistics import values_at_positions
from tripledger.operators.ranges import count_in_ranges
from tripledger.reports.demand import peak_concurrency
from tripledger.schemas import DOUBLE, INT, WALL_TIME, schema_of
from tripledger.session import create_local_dataframe


def test_values_at_positions_match_sorted_list(spark):
    rng = random.Random(1)
    groups = {
        1: [rng.lognormvariate(0, 8) * rng.choice([-1, 1]) for _ in range(500)],
        2: [10 + rng.randrange(50) * 1e-9 for _ in range(500)],
        3: [-math.inf, -1e308, 0.0, 5e-324, 1e308, math.inf, math.inf],
        4: [7.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group] + [
        (None, 1.0),
        (1, None),
        (5, None),
    ]
    positions = {
        "first": F.lit(1),
        "median": F.ceil(F.col("group_size") / 2),
        "last": F.col("group_size"),
    }
    actual = values_at_positions(
        create_local_dataframe(spark, rows, schema_of(key=INT, value=DOUBLE)),
        ["key"],
        "value",
        positions,
    )
    assert_same_rows(
        actual,
        [
            (k, len(g), min(g), sorted(g)[(len(g) - 1) // 2], max(g))
            for k, g in groups.items()
        ],
        0,
    )


def test_sessions_span_multiple_day_boundaries(spark):
    rng, gap = random.Random(2), timedelta(hours=2)
    sessions = [[at("2021-03-12 22:00")]]
    for _ in range(400):
        step = rng.choice(
            [gap] * 30
            + [gap / 3] * 5
            + [gap * 0, gap + timedelta(microseconds=1), gap * 9]
        )
        event_time = sessions[-1][-1] + step
        if step > gap:
            sessions.append([])
        sessions[-1].append(event_time)
    events = create_local_dataframe(
        spark,
        [(1, event_time) for session in sessions for event_time in session],
        schema_of(key=INT, at=WALL_TIME),
    )
    assert max(session[-1] - session[0] for session in sessions) > timedelta(days=2)
    expected = [
        (1, session[0], session[-1], len(session))
        for session in sessions
        if len(session) > 2
    ]
    assert_same_rows(
        sessionize(events, ["key"], "at", gap.seconds, keep=F.col("row_count") > 2),
        expected,
    )


def test_overlapping_ranges_are_counted_independently(spark, any_join):
    rng = random.Random(3)

    def random_timestamp():
        return at("2021-01-20") + timedelta(hours=6 * rng.randrange(240))

    pickups = [random_timestamp() for _ in range(300)]
    ranges = [(n, random_timestamp(), random_timestamp()) for n in range(80)]
    schema = schema_of(run_id=INT, interval_start=WALL_TIME, interval_end=WALL_TIME)
    counts = count_in_ranges(
        create_df(spark, map(raw_row, [*pickups, None])),
        create_local_dataframe(spark, ranges, schema),
    )
    expected = [
        (n, sum(start <= pickup < end for pickup in pickups))
        for n, start, end in ranges
        if start < end
    ]
    assert_same_rows(counts, expected)


def test_back_to_back_trips_are_not_concurrent(spark):
    trips = [
        ("2021-03-01 10:00", 10),
        ("2021-03-01 10:10", 10),
        ("2021-03-01 23:50", 30),
        ("2021-03-05 23:50", 10),
    ]
    peaks = peak_concurrency(
        create_df(spark, [raw_row(*trip) for trip in trips])
    ).select("peak_trips", "peak_at")
    assert_same_rows(
        peaks,
        [
            (1, at(timestamp))
            for timestamp in ("2021-03-01 10:00", "2021-03-02", "2021-03-05 23:50")
        ],
    )
