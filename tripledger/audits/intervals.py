"""Audits of load intervals: load status, pending rows and dry runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import pickup_date, pickup_load_day
from tripledger.functions.times import interval_start, month_key
from tripledger.operators.admission import is_loadable, loadable_trips
from tripledger.operators.conform import align_schema
from tripledger.operators.ranges import count_in_ranges, parse_requests
from tripledger.operators.sizing import materialize_in_small_partitions
from tripledger.schedule import Schedule
from tripledger.schemas import PICKUP, RAW_COLUMNS

BASELINE_WEEKS = 4
MIN_BASELINE_INTERVALS = 2
ALERT_FACTOR = 2


def align_to_schedule(schedule: Schedule, *daily_counts: DataFrame) -> DataFrame:
    """Combine daily counts by ``load_day`` into one row per interval, filling missing counts with 0."""
    combined = schedule.calendar(daily_counts[0].sparkSession)
    for counts in daily_counts:
        combined = combined.unionByName(counts, allowMissingColumns=True)
    return combined.groupBy("load_day").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    )


def _rows_per_day(trips: DataFrame, count_col: str) -> DataFrame:
    return trips.groupBy(pickup_load_day().alias("load_day")).agg(
        F.count("*").alias(count_col)
    )


def _scheduled_rows_per_day(
    trips: DataFrame, schedule: Schedule, count_col: str
) -> DataFrame:
    return _rows_per_day(trips.filter(schedule.span.holds(F.col(PICKUP))), count_col)


def interval_decisions(raw: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each scheduled interval with its file month, raw row count and decision: 'load' or 'skip'."""
    load_day = F.col("load_day")
    return align_to_schedule(
        schedule, _scheduled_rows_per_day(raw, schedule, "present_rows")
    ).select(
        interval_start(load_day).alias("interval_start"),
        interval_start(F.date_add(load_day, 1)).alias("interval_end"),
        month_key(load_day).alias("file_month"),
        "present_rows",
        F.when(F.col("present_rows") == 0, "load").otherwise("skip").alias("decision"),
    )


def interval_dates(trips: DataFrame) -> DataFrame:
    """Count trips by load interval and calendar date to show which summary rows each run affects."""
    counts = (
        trips.filter(all_not_null(PICKUP))
        .groupBy(pickup_load_day().alias("load_day"), pickup_date().alias("date"))
        .agg(F.count("*").alias("num_trips"))
    )
    load_day = F.col("load_day")
    return counts.select(
        interval_start(load_day).alias("interval_start"),
        "date",
        month_key(load_day).alias("trip_period"),
        "num_trips",
    )


def request_decisions(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Dry-run each request independently, returning 'invalid', 'load' or 'skip' and the raw row count in its range."""
    parsed = parse_requests(requests)
    is_valid = all_not_null("file_month", "interval_start", "interval_end")
    present_rows = F.when(is_valid, F.zeroifnull("row_count"))
    return parsed.join(count_in_ranges(raw, parsed), "run_id", "left").select(
        *parsed.columns,
        present_rows.alias("present_rows"),
        F.when(~is_valid, "invalid")
        .when(present_rows == 0, "load")
        .otherwise("skip")
        .alias("decision"),
    )


def catch_up_counts(source: DataFrame, raw: DataFrame, schedule: Schedule) -> DataFrame:
    """Count the rows per interval that a catch-up run would read, stage, keep after deduplication and insert."""
    copy_counts = (
        loadable_trips(align_schema(source), schedule).groupBy(*RAW_COLUMNS).count()
    )
    staged_counts = copy_counts.groupBy(pickup_load_day().alias("load_day")).agg(
        F.sum("count").alias("staged_rows"), F.count("*").alias("distinct_rows")
    )
    counts = align_to_schedule(
        schedule,
        _scheduled_rows_per_day(source, schedule, "source_rows"),
        materialize_in_small_partitions(staged_counts, source),
        _scheduled_rows_per_day(raw, schedule, "present_rows"),
    )
    return counts.select(
        interval_start(F.col("load_day")).alias("interval_start"),
        *counts.columns[1:],
        F.when(F.col("present_rows") == 0, F.col("distinct_rows"))
        .otherwise(0)
        .alias("inserted_rows"),
    )


def find_load_gaps(raw: DataFrame, source: DataFrame, schedule: Schedule) -> DataFrame:
    """Find ranges of consecutive intervals with no raw rows and count the loadable source rows pending for each."""
    empty_intervals = align_to_schedule(
        schedule,
        _scheduled_rows_per_day(raw, schedule, "present_rows"),
        _rows_per_day(source.filter(is_loadable(schedule)), "waiting_rows"),
    ).filter(F.col("present_rows") == 0)
    # Gaps and islands: consecutive days share (date - row number). The global window has only one row per interval.
    gap_key = F.date_sub("load_day", F.row_number().over(Window.orderBy("load_day")))
    return (
        empty_intervals.withColumn("stretch", gap_key)
        .groupBy("stretch")
        .agg(
            interval_start(F.min("load_day")).alias("gap_start"),
            interval_start(F.date_add(F.max("load_day"), 1)).alias("gap_end"),
            F.count("*").cast("int").alias("num_intervals"),
            F.sum("waiting_rows").alias("waiting_rows"),
        )
        .drop("stretch")
    )


def volume_alerts(raw: DataFrame) -> DataFrame:
    """Compare each loaded interval's row count with the median for the same weekday over the previous four weeks.

    The insert-once rule prevents later runs from completing a partial load, so a 'low' interval needs a reload.
    """
    counts = _rows_per_day(raw.filter(all_not_null(PICKUP)), "row_count")
    # Explode each count to its own interval and to the later intervals that use it in their baseline.
    exploded = counts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    )
    curr, prior = (
        F.when(cond, F.col("row_count"))
        for cond in (F.col("weeks_later") == 0, F.col("weeks_later") > 0)
    )
    target_day = F.date_add("load_day", F.col("weeks_later") * 7)
    with_baseline = exploded.groupBy(
        interval_start(target_day).alias("interval_start")
    ).agg(
        F.max(curr).alias("row_count"),
        F.when(F.count(prior) >= MIN_BASELINE_INTERVALS, F.median(prior)).alias(
            "baseline"
        ),
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count < baseline / ALERT_FACTOR, "low")
        .when(row_count > baseline * ALERT_FACTOR, "high")
        .otherwise("normal")
    )
    return with_baseline.filter(row_count.isNotNull()).withColumn("status", status)
