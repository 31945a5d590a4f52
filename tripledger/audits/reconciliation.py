"""Reconciliation checks across the source files, the raw table and the summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.audits.intervals import align_to_schedule
from tripledger.functions.measures import pickup_load_day
from tripledger.functions.times import interval_start, month_key
from tripledger.operators.admission import loadable_trips
from tripledger.operators.conform import align_schema
from tripledger.operators.row_sets import count_copies
from tripledger.operators.sizing import materialize_in_small_partitions
from tripledger.operators.summaries import trip_totals, with_measures
from tripledger.schedule import Schedule
from tripledger.schemas import PICKUP


def compare_source_to_raw(
    source_df: DataFrame, raw_df: DataFrame, schedule: Schedule
) -> DataFrame:
    """Count missing, unexpected and duplicate rows in the raw table for each interval, relative to the source."""
    copies_df = count_copies(
        loadable_trips(align_schema(source_df), schedule),
        raw_df.filter(schedule.span.holds(F.col(PICKUP))),
    )
    source_count = F.col("offered_copies")
    raw_count = F.col("stored_copies")
    counts_df = copies_df.groupBy(pickup_load_day().alias("load_day")).agg(
        F.count_if(source_count > 0).alias("expected_rows"),
        F.sum(raw_count).alias("raw_rows"),
        F.count_if(raw_count == 0).alias("missing_rows"),
        F.count_if(source_count == 0).alias("unexpected_rows"),
        F.sum(F.when(raw_count > 1, raw_count - 1)).alias("repeated_rows"),
    )
    return align_to_schedule(
        schedule, materialize_in_small_partitions(counts_df, source_df, raw_df)
    ).select(
        interval_start(F.col("load_day")).alias("interval_start"),
        *counts_df.columns[1:],
    )


def reconcile_summary_grains(raw_df: DataFrame) -> DataFrame:
    """Reconcile trip counts between the daily and monthly summaries.

    For each month, count the trips in that load period, those picked up in that calendar month, and those in
    both. Also sum the daily summary, which counts a date once per payment type tied for most frequent.
    """
    date = F.col("date")
    period = F.col("trip_period")
    num_trips = F.col("num_trips")
    date_window = Window.partitionBy(date)
    payment_window = Window.partitionBy(date, "payment_type")
    totals_df = trip_totals(raw_df, "trip_period", "date", "payment_type").withColumns(
        {
            "date_trips": F.sum(num_trips).over(date_window),
            "payment_trips": F.sum(num_trips).over(payment_window),
            "is_first_period": F.row_number().over(payment_window.orderBy(period)) == 1,
        }
    )
    is_summary_row = F.col("is_first_period") & (
        F.col("payment_trips") == F.max("payment_trips").over(date_window)
    )
    # Explode each total into two rows, keyed by load period and by calendar month.
    exploded_df = totals_df.withColumn(
        "summary_trips", F.when(is_summary_row, F.col("date_trips"))
    ).select(
        "*", F.posexplode(F.array(period, month_key(date))).alias("book", "month_key")
    )
    is_period_row = F.col("book") == 0
    is_calendar_row = F.col("book") == 1

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, F.zeroifnull(count)).otherwise(0))

    return (
        exploded_df.filter(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(
            sum_if(is_period_row, num_trips).alias("period_trips"),
            sum_if(is_calendar_row, num_trips).alias("calendar_trips"),
            sum_if(is_calendar_row & (period == F.col("month_key")), num_trips).alias(
                "shared_trips"
            ),
            sum_if(is_calendar_row, F.col("summary_trips")).alias("daily_table_trips"),
        )
    )


def count_missing_measures(raw_df: DataFrame) -> DataFrame:
    """Count the trips per period that each summary measure excludes because of a null value.

    Surcharges are included only if both are non-null. ``uncounted_surcharges`` sums the surcharge of trips
    that have just one.
    """
    measures = {
        "duration": "trip_duration_minutes",
        "passenger": "passenger_count",
        "fare": "fare_amount",
        "tip": "tip_amount",
        "surcharges": "all_surcharge",
        "airport_fee": "airport_fee",
    }
    partial_surcharge = F.when(
        F.isnull("all_surcharge"),
        F.coalesce("improvement_surcharge", "congestion_surcharge"),
    )
    return (
        with_measures(raw_df)
        .groupBy("trip_period")
        .agg(
            F.count("*").alias("num_trips"),
            *(
                F.count_if(F.isnull(column)).alias(f"without_{name}")
                for name, column in measures.items()
            ),
            F.zeroifnull(F.sum(partial_surcharge)).alias("uncounted_surcharges"),
        )
    )
