"""Test the query plan and file layout properties that jobs rely on to scale."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import at, create_df, raw_row, resent_row
from tripledger import catalog
from tripledger.audits import deliveries
from tripledger.functions.times import seconds, wall_time
from tripledger.operators import joins, row_sets
from tripledger.operators.summaries import DAILY, summarize
from tripledger.schedule import YEAR_2021
from tripledger.schemas import DELIVERY_SCHEMA, DROPOFF, PICKUP, RAW_SCHEMA
from tripledger.session import setting
from tripledger.sources.datasets import read_raw_trips

READ_ONLY_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if re.search("audits|reports", query.__module__)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_audits_and_reports_avoid_cross_joins_and_python_udfs(
    spark, awkward_data, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas",
        plan_of(READ_ONLY_QUERIES[name](spark, awkward_data)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "conform_drifted_files",
        "duplicate_trip_groups",
        "row_fingerprint",
        "trip_anomaly_scores",
        "trip_measures",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_data, plan_of, name):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        code = plan_of(catalog.queries()[name](spark, awkward_data), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_summary_uses_single_pruned_scan_and_no_join(spark, awkward_data, plan_of):
    plan = plan_of(summarize(read_raw_trips(spark, awkward_data), DAILY))
    assert (
        count_plan_operators(plan)["Scan"],
        count_plan_operators(plan)["Exchange"],
    ) == (1, 2)
    assert (
        "partial_sum" in plan
        and "Join" not in plan
        and "store_and_fwd_flag" not in plan
    )


@pytest.mark.parametrize("seconds_apart", [1, 0], ids=["one interval", "one row"])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, seconds_apart
):
    pickup = wall_time(at("2021-03-02")) + seconds(seconds_apart) * F.col("id")
    columns = {name: F.lit(value) for name, value in raw_row().items()} | {
        PICKUP: pickup,
        DROPOFF: pickup,
    }
    spark.range(80_000, numPartitions=8).withColumns(columns).to(
        RAW_SCHEMA
    ).write.parquet(str(tmp_path / "hot"))
    (part,) = warehouse.raw().append(spark.read.parquet(str(tmp_path / "hot")))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.raw().path, part).glob("*.parquet")
    ]
    assert sum(row_counts) == 80_000 and max(row_counts) < 80_000 / 3


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    def is_broadcast(text_length):
        lookup = spark.range(10).withColumn("text", F.lit("x" * text_length))
        return "BroadcastHashJoin" in plan_of(
            spark.range(10).join(joins.broadcast_if_small(lookup), "id")
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert is_broadcast(10) and not is_broadcast(100)


@pytest.mark.parametrize(
    "audit", ["delivery_fates", "restated_dates", "correction_changes"]
)
def test_delivery_audits_push_down_date_filters_to_raw_scan(
    spark, awkward_data, plan_of, audit
):
    resent = create_df(
        spark, [resent_row("2021-05-01", "2021-03-07 02:30")], DELIVERY_SCHEMA
    )
    raw = read_raw_trips(spark, awkward_data)
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = plan_of(
            getattr(deliveries, audit)(raw=raw, resent=resent, schedule=YEAR_2021)
        )
    scans = re.findall(r"raw_trip_data.parquet\]\n(.*)", plan)
    bounds_pattern = rf"GreaterThanOrEqual\({PICKUP},2021-03-06T23:00\), LessThan\({PICKUP},2021-03-0[78]T23:00\)"
    assert scans and all(
        re.search(bounds_pattern, pushed_filters) for pushed_filters in scans
    )


@pytest.mark.parametrize(
    ("words", "most_passed"),
    [(row_sets.FILTER_WORDS, 100), (1, 1000)],
    ids=["roomy", "full"],
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(row_sets, "FILTER_WORDS", words)
    trips = [raw_row(minutes=minutes) for minutes in range(1050)]
    existing_df = create_df(spark, trips[:1000])
    incoming_df = create_df(spark, trips[900:])
    assert (
        100
        <= row_sets.possible_matches(incoming_df, existing_df).count()
        <= most_passed
    )
    assert_same_rows(
        row_sets.find_new_trips(incoming_df, existing_df),
        create_df(spark, trips[1000:]),
    )
