"""Streaming loads triggered by file arrival instead of a schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.measures import pickup_load_day
from tripledger.functions.times import MONTH_PATTERN, interval_start
from tripledger.operators.admission import LoadRules, loadable_deliveries
from tripledger.operators.conform import align_schema, conform
from tripledger.operators.row_sets import find_new_trips
from tripledger.plans.catch_up import load_empty_intervals
from tripledger.plans.refresh import refresh_summaries
from tripledger.plans.restate import append_new_trips
from tripledger.schedule import Schedule, in_intervals, stretches
from tripledger.schemas import DELIVERY_SCHEMA, LONG, RAW_COLUMNS, WALL_TIME, schema_of
from tripledger.scratch import checkpointed
from tripledger.sources.landing import MONTH_FILE_TEMPLATE, LandingZone
from tripledger.sources.load_log import LoadLog
from tripledger.sources.trip_table import collect_load_days
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import (
    UNTIL_CAUGHT_UP,
    TriggerConfig,
    read_file_stream,
    start,
)

DISTINCT_TRIPS_TABLE = "distinct_trips"
DELIVERY_LOG_TABLE = "delivery_log"
DELIVERY_LOG_SCHEMA = schema_of(
    interval_start=WALL_TIME,
    delivered_at=WALL_TIME,
    inserted_rows=LONG,
    refused_rows=LONG,
)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LAST_BATCH_KEY = "last_batch"


def start_landing_stream(
    warehouse: Warehouse,
    landing: LandingZone,
    schedule: Schedule,
    rules: LoadRules | None = None,
    pace: TriggerConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Load empty intervals from each monthly file as it arrives, and refresh both summaries.

    Streams need a fixed schema and the files have schema drift, so only their paths are streamed. Each month is
    then read in full with its own schema. The insert-once rule makes replaying a batch or file idempotent.
    """
    rules = warehouse.raw().adopt(rules)

    def load_months(batch_df: DataFrame, _batch_id: int) -> None:
        months = {row.month for row in batch_df.distinct().collect()}
        for date_range in stretches(
            day
            for day in schedule.days()
            if months.intersection(rules.months_read([day]))
        ):
            load_empty_intervals(warehouse, landing, date_range, rules)
        refresh_summaries(warehouse)

    warehouse.create_tables()
    files = read_file_stream(
        warehouse.spark, landing.path("*"), _FILE_LISTING_SCHEMA, pace, "binaryFile"
    )
    month = F.regexp_extract(
        "path", ".*/" + MONTH_FILE_TEMPLATE.format(month=f"({MONTH_PATTERN})"), 1
    )
    months_df = files.select(month.alias("month")).filter(
        F.col("month").isin(*rules.months_read(schedule.days()))
    )
    return start(months_df, load_months, warehouse, "landing", pace)


def start_distinct_trips_stream(
    warehouse: Warehouse, deliveries_path: str, pace: TriggerConfig = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Deduplicate and store delivered trips, regardless of how late duplicates arrive.

    Stateful deduplication would need unbounded state. Instead, each batch is compared with the stored trips in
    the same intervals, which also makes batch replays idempotent.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_trips(warehouse.trips(DISTINCT_TRIPS_TABLE), batch_df)

    warehouse.trips(DISTINCT_TRIPS_TABLE)
    stream = conform(
        align_schema(
            read_file_stream(warehouse.spark, deliveries_path, DELIVERY_SCHEMA, pace)
        )
    )
    return start(stream, append_batch, warehouse, DISTINCT_TRIPS_TABLE, pace)


def start_deliveries_stream(
    warehouse: Warehouse,
    deliveries_path: str,
    schedule: Schedule,
    pace: TriggerConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Load each empty interval from its earliest delivery, and log the count of rows rejected from later ones.

    Deliveries must arrive in chronological order. A batch may contain several, and one may span many batches.
    """
    rules = warehouse.raw().adopt(None)

    def load_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        log = LoadLog(warehouse, DELIVERY_LOG_TABLE, DELIVERY_LOG_SCHEMA)
        log.raw.adopt(rules)
        if log.table.notes.get(_LAST_BATCH_KEY) != batch_id:
            _load_first_deliveries(log, batch_df, schedule, batch_id)

    warehouse.table(DELIVERY_LOG_TABLE).create(DELIVERY_LOG_SCHEMA)
    stream = loadable_deliveries(
        read_file_stream(warehouse.spark, deliveries_path, DELIVERY_SCHEMA, pace),
        schedule,
        rules,
    )
    return start(
        _with_interval_start(stream),
        load_deliveries,
        warehouse,
        DELIVERY_LOG_TABLE,
        pace,
    )


def _with_interval_start(trips: DataFrame) -> DataFrame:
    return trips.withColumn("interval_start", interval_start(pickup_load_day()))


def _load_first_deliveries(
    log: LoadLog, trips: DataFrame, schedule: Schedule, batch_id: int
) -> None:
    delivery_keys = ["interval_start", "delivered_at"]
    delivery_counts = checkpointed(trips.groupBy(*delivery_keys).count())
    new_deliveries = delivery_counts.filter(
        in_intervals(F.col("interval_start"), log.raw.empty_days(schedule))
    )
    in_progress_deliveries = delivery_counts.join(
        log.table.read(), delivery_keys, "left_semi"
    )
    # Safe to broadcast: there is at most one row per scheduled interval.
    first_deliveries = (
        new_deliveries.union(in_progress_deliveries)
        .groupBy("interval_start")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )
    first_deliveries = F.broadcast(first_deliveries)
    rejected_counts = delivery_counts.join(
        first_deliveries, delivery_keys, "left_anti"
    ).select("interval_start", F.col("count").alias("refused"))

    def build_updated_log(appended_df: DataFrame) -> DataFrame:
        inserted_counts = (
            _with_interval_start(appended_df)
            .groupBy("interval_start")
            .count()
            .join(first_deliveries, "interval_start")
        )
        entries = (
            log.table.read()
            .union(inserted_counts.select(*delivery_keys, "count", F.lit(0)))
            .union(
                rejected_counts.select(
                    "interval_start", F.lit(None), F.lit(0), "refused"
                )
            )
        )
        return entries.groupBy("interval_start").agg(
            F.min("delivered_at").alias("delivered_at"),
            F.sum("inserted_rows").alias("inserted_rows"),
            F.sum("refused_rows").alias("refused_rows"),
        )

    accepted_trips = trips.join(first_deliveries, delivery_keys, "left_semi").select(
        *RAW_COLUMNS
    )
    in_progress_days = collect_load_days(in_progress_deliveries, "interval_start")
    new_trips = (
        find_new_trips(accepted_trips, log.raw.read_days(in_progress_days))
        if in_progress_days
        else accepted_trips.distinct()
    )
    log.load(new_trips, build_updated_log, {_LAST_BATCH_KEY: batch_id})
