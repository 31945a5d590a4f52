"""Replay run requests with overlapping pickup ranges as if they ran sequentially in ``run_id`` order.

Sequential execution would scan the files and the raw table once per request. Instead, trips are counted once
per time slot, each request's outcome is derived from those counts, and a single job appends the rows.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.operators.admission import LoadRules
from tripledger.operators.conform import (
    BadSchemaError,
    check_schema,
    conform,
    has_overflow,
)
from tripledger.operators.joins import broadcast_if_small
from tripledger.operators.ranges import TimeSlots, join_covered_slots, parse_requests
from tripledger.plans.boundary import half_delivered, rows_for_runs
from tripledger.schedule import Interval
from tripledger.schemas import LONG, PICKUP, TEXT, schema_of
from tripledger.scratch import checkpointed
from tripledger.session import run_concurrently
from tripledger.sources.landing import CorruptFileError, LandingZone
from tripledger.sources.load_log import LoadLog
from tripledger.sources.trip_table import collect_load_days
from tripledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"
RUN_LOG_SCHEMA = schema_of(
    run_id=LONG, outcome=TEXT, staged_rows=LONG, present_rows=LONG, inserted_rows=LONG
)


def replay_requests(
    warehouse: Warehouse,
    landing: LandingZone,
    requests: DataFrame,
    rules: LoadRules | None = None,
) -> DataFrame:
    """Process requests not yet in the run log with insert-once semantics and return the updated log.

    A request is 'loaded' if its range has no raw rows yet and 'skipped' otherwise. It is marked 'failed' and
    loads nothing if an argument is malformed, its file is unusable or one of its rows overflows an integer.
    """
    run_log = LoadLog(warehouse, RUN_LOG_TABLE, RUN_LOG_SCHEMA)
    rules = run_log.raw.adopt(rules)
    existing_entries = run_log.table.read()
    pending = checkpointed(
        parse_requests(requests).join(existing_entries, "run_id", "left_anti")
    )
    files = _read_valid_files(landing, pending)
    runnable = pending.filter(
        F.col("file_month").isin(list(files))
        & all_not_null("interval_start", "interval_end")
    )
    start, end = runnable.agg(F.min("interval_start"), F.max("interval_end")).first()
    if start is None:
        run_log.table.replace(_with_failures(existing_entries, pending))
        return run_log.table.read()

    pickup_range = Interval(start, end)
    slots = TimeSlots(runnable)
    incoming = slots.assign(
        rows_for_runs(landing, files, rules).filter(pickup_range.holds(F.col(PICKUP)))
    )
    claims = checkpointed(
        _build_slot_claims(
            runnable,
            incoming,
            slots.assign(run_log.raw.read_interval(pickup_range)),
            rules,
        )
    )
    slot_loaders = _assign_slot_loaders(claims)

    def build_full_log(appended: DataFrame) -> DataFrame:
        insert_counts = (
            slots.assign(appended)
            .groupBy("slot")
            .agg(F.count("*").alias("inserted"))
            .join(slot_loaders, "slot")
        )
        return _with_failures(
            existing_entries.unionByName(
                _build_log_entries(runnable, claims, insert_counts)
            ),
            pending,
        )

    rows_to_load = incoming.join(
        broadcast_if_small(slot_loaders), ["file_month", "slot"], "left_semi"
    )
    if rules.complete_boundary:
        incomplete_days = half_delivered(
            landing, collect_load_days(rows_to_load) - {None}, rules
        )
        run_log.raw.note_awaited(incomplete_days, incomplete_days)
    run_log.load(
        conform(rows_to_load, whole_fares=rules.whole_fares).distinct(), build_full_log
    )
    return run_log.table.read()


def _read_valid_files(
    landing: LandingZone, requests: DataFrame
) -> dict[str, DataFrame]:
    """Return a DataFrame for each requested month whose file exists, is readable and has the required columns."""

    def try_read_file(month: str) -> DataFrame | None:
        try:
            df = landing.read_file(month)
            check_schema(df.schema)
        except (CorruptFileError, BadSchemaError) as error:
            log.warning("Requests for %s fail: %s", month, error)
            return None
        return df

    requests_with_file = requests.filter(F.col("file_month").isin(landing.months()))
    months = sorted(
        month
        for (month,) in requests_with_file.select("file_month").distinct().collect()
    )
    results = zip(
        months, run_concurrently(landing.spark, try_read_file, months), strict=True
    )
    return {month: df for month, df in results if df is not None}


def _build_slot_claims(
    requests: DataFrame, incoming: DataFrame, existing: DataFrame, rules: LoadRules
) -> DataFrame:
    """Count the rows ``staged`` from each request's file and those already ``present``, per slot in its range.

    The output size depends on the requests and the calendar, not on trip volume.
    """
    source_counts = incoming.groupBy("slot", F.col("file_month").alias("found_in")).agg(
        F.count("*").alias("staged"),
        F.count_if(has_overflow(incoming, rules.whole_fares)).alias("overflowing"),
    )
    raw_counts = existing.groupBy("slot").agg(F.count("*").alias("present"))

    def sum_for_requested_file(name: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("found_in") == F.col("file_month"), F.col(name)))
        ).alias(name)

    return (
        join_covered_slots(
            requests, source_counts.unionByName(raw_counts, allowMissingColumns=True)
        )
        .groupBy("run_id", "file_month", "slot")
        .agg(
            sum_for_requested_file("staged"),
            sum_for_requested_file("overflowing"),
            F.zeroifnull(F.sum("present")).alias("present"),
        )
    )


def _assign_slot_loaders(claims: DataFrame) -> DataFrame:
    """Map each ``slot`` that receives rows to the request that loads it (``loader``) and its ``file_month``.

    A request loads only if no earlier request inserts rows into its range. Each iteration accepts the requests
    with no earlier conflict and eliminates those blocked by an accepted request, until no conflicts remain.
    """
    has_staged_rows = F.col("staged") > 0
    is_ineligible = (
        F.sum(F.col("present") + F.col("overflowing")).over(
            Window.partitionBy("run_id")
        )
        > 0
    )
    candidates = claims.withColumn("is_out", is_ineligible).filter(~F.col("is_out"))
    while True:
        candidates = _flag_conflicting_claims(candidates, has_staged_rows, "waits")
        candidates = _flag_conflicting_claims(
            candidates, has_staged_rows & ~F.col("waits"), "is_out"
        )
        candidates = checkpointed(candidates.filter(~F.col("is_out")))
        if candidates.filter("waits").isEmpty():
            return candidates.filter(has_staged_rows).select(
                "slot", "file_month", F.col("run_id").alias("loader")
            )


def _flag_conflicting_claims(
    claims: DataFrame, is_blocking: Column, flag_column: str
) -> DataFrame:
    """Flag all claims of each request that shares a slot with an earlier claim satisfying ``is_blocking``."""
    first_blocking_run = F.min(F.when(is_blocking, F.col("run_id"))).over(
        Window.partitionBy("slot")
    )
    is_blocked = F.min("first_leader").over(Window.partitionBy("run_id")) < F.col(
        "run_id"
    )
    return claims.withColumn("first_leader", first_blocking_run).withColumn(
        flag_column, is_blocked.eqNullSafe(True)
    )


def _build_log_entries(
    requests: DataFrame, claims: DataFrame, insert_counts: DataFrame
) -> DataFrame:
    """Build 'loaded' or 'skipped' log entries for the requests that reached the insert-once check."""

    def sum_inserted_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("inserted"))))

    run_id = F.col("run_id")
    loader_id = F.col("loader")
    present_rows = F.zeroifnull(F.sum("present")) + sum_inserted_if(loader_id < run_id)
    request_slots = (
        requests.select("run_id")
        .join(claims, "run_id", "left")
        .join(insert_counts, "slot", "left")
    )
    outcomes = request_slots.groupBy("run_id").agg(
        F.when(present_rows > 0, "skipped").otherwise("loaded").alias("outcome"),
        F.zeroifnull(F.sum("staged")).alias("staged_rows"),
        present_rows.alias("present_rows"),
        sum_inserted_if(loader_id == run_id).alias("inserted_rows"),
        F.zeroifnull(F.sum("overflowing")).alias("overflowing"),
    )
    return outcomes.filter(F.col("overflowing") == 0).drop("overflowing")


def _with_failures(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a 'failed' entry for every request without a log entry."""
    return entries.join(requests.select("run_id"), "run_id", "full").fillna(
        {"outcome": "failed"}
    )
