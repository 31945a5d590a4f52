"""Replaying run requests as a batch must give the same result as running them sequentially."""

import random
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.rows import (
    REQUEST_SCHEMA,
    arrow_table,
    at,
    feed_row,
    file_table,
    create_df,
    write_landing_files,
    raw_row,
    write_file,
)
from tripledger.plans.queries import run_requests_replay
from tripledger.plans.replay import replay_requests
from tripledger.schemas import RAW_SCHEMA
from tripledger.sql_parts import build_conformed_subquery

FAILED = ("failed", None, None, None)


def parse_strict_datetime(text, fmt):
    try:
        parsed = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.strftime(fmt) == text else None


def run_sequentially(requests, source_rows, raw_rows):
    """Run the requests one at a time and return the run log and raw rows. Trips are tuples of raw columns."""
    log, raw_rows, months = [], list(raw_rows), {trip[3] for trip in source_rows}
    for request in sorted(requests, key=lambda request: request["run_id"]):
        day = parse_strict_datetime(request["execution_date"], "%Y-%m-%d")
        start, end = (
            parse_strict_datetime(request[bound], "%Y-%m-%d %H:%M:%S")
            for bound in ("start_date", "end_date")
        )
        if None in (day, start, end) or (month := f"{day:%Y-%m}") not in months:
            log.append((request["run_id"], *FAILED))
            continue
        staged = [
            trip
            for trip in source_rows
            if trip[3] == month and trip[1] and start <= trip[1] < end
        ]
        existing_count = sum(
            1 for trip in raw_rows if trip[1] and start <= trip[1] < end
        )
        inserted = set() if existing_count else set(staged)
        raw_rows += inserted
        log.append(
            (
                request["run_id"],
                "skipped" if existing_count else "loaded",
                len(staged),
                existing_count,
                len(inserted),
            )
        )
    return log, raw_rows


def make_run_request(
    run_id, start="2021-03-01 23:00", hours=24, execution_date="2021-03-01"
):
    bounds = {
        "start_date": str(at(start)),
        "end_date": str(at(start) + timedelta(hours=hours)),
    }
    return {"run_id": run_id, "execution_date": execution_date} | bounds


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_dataset_replay_matches_sequential_runs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    requests, source_rows, existing_rows = (
        run_sql(f"FROM {table}", data_dir)
        for table in (
            "load_runs",
            build_conformed_subquery("source_trips"),
            "raw_trip_data",
        )
    )
    expected, _ = run_sequentially(
        requests.to_pylist(), collect_rows(source_rows), collect_rows(existing_rows)
    )
    assert_same_rows(run_requests_replay(spark, data_dir), expected)


def test_overlapping_requests_across_two_files_match_sequential_runs(
    spark, warehouse, landing, any_join
):
    rng = random.Random(3)
    months = ["2021-02", "2021-03"]

    def random_timestamp():
        return at("2021-02-22") + timedelta(minutes=30 * rng.randrange(700))

    trips = [(random_timestamp(), rng.choice(months)) for _ in range(250)]
    existing_rows = [raw_row(random_timestamp()) for _ in range(3)]
    sliding_requests = [
        make_run_request(n, at("2021-02-26") + timedelta(hours=10 * n), 20)
        for n in range(8)
    ]
    random_requests = [
        make_run_request(
            n, random_timestamp(), rng.randint(-2, 30), f"{rng.choice(months)}-10"
        )
        for n in range(8, 70)
    ]
    requests = rng.sample(sliding_requests + random_requests, 70)
    write_landing_files(
        landing, *(feed_row(pickup, file_month=month) for pickup, month in trips)
    )
    warehouse.raw().append(create_df(spark, existing_rows))

    source_rows = [raw_row(pickup, trip_period=month) for pickup, month in trips]
    expected_log, expected_raw = run_sequentially(
        requests,
        *(
            collect_rows(arrow_table(rows, RAW_SCHEMA))
            for rows in (source_rows, existing_rows)
        ),
    )
    assert_same_rows(
        replay_requests(warehouse, landing, create_df(spark, requests, REQUEST_SCHEMA)),
        expected_log,
    )
    assert_same_rows(warehouse.raw().read(), expected_raw)


def test_failed_request_does_not_block_later_requests(spark, warehouse, landing):
    write_landing_files(
        landing, feed_row(), feed_row("2021-03-03 10:00", fare_amount=3e9)
    )
    write_file(landing.path("2021-04"), file_table([feed_row()]).drop_columns("extra"))
    bad_argument_requests = [
        make_run_request(1, execution_date="2021-3-1"),
        make_run_request(2) | {"end_date": None},
    ]
    bad_file_requests = [
        make_run_request(3, execution_date="2021-04-01"),
        make_run_request(4, execution_date="2021-05-01"),
    ]
    requests = [
        *bad_argument_requests,
        *bad_file_requests,
        make_run_request(5, hours=48),
        make_run_request(6),
    ]
    log = replay_requests(
        warehouse, landing, create_df(spark, requests, REQUEST_SCHEMA)
    )
    assert_same_rows(
        log, [*((n, *FAILED) for n in range(1, 6)), (6, "loaded", 1, 0, 1)]
    )


def test_request_runs_exactly_once_when_interrupted_before_log_commit(
    spark, warehouse, landing, stop_at_commit
):
    write_landing_files(landing, feed_row())
    requests = create_df(
        spark,
        [make_run_request(1), make_run_request(2, execution_date="")],
        REQUEST_SCHEMA,
    )
    with stop_at_commit("run_log"), pytest.raises(InterruptedError):
        replay_requests(warehouse, landing, requests.filter("run_id = 1"))
    assert_same_rows(
        replay_requests(warehouse, landing, requests),
        [(1, "loaded", 1, 0, 1), (2, *FAILED)],
    )
    assert warehouse.raw().read().count() == 1
