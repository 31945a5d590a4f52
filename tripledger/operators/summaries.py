"""Daily and monthly trip summaries.

Trips are pre-aggregated into additive counts and sums. Averages, the most frequent payment type and all
coarser grains are derived from those few rows, so the trips are scanned once and never joined or sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from tripledger.functions.measures import (
    duration_minutes,
    pickup_date,
    positive_flag,
    surcharges,
)
from tripledger.functions.numbers import checked_int
from tripledger.functions.times import interval_start
from tripledger.schedule import storage_partition_day
from tripledger.schemas import INT, PICKUP, TEXT, summary_schema


@dataclass(frozen=True)
class Grain:
    """A summary table and the grouping key that becomes its ``date`` column."""

    table: str
    key: str
    key_type: DataType


DAILY = Grain("daily_trips", "date", DateType())
MONTHLY = Grain("monthly_trips", "trip_period", TEXT)
GRAINS = (DAILY, MONTHLY)

# Maps each output column to the trip column it sums.
_SUMS = {
    "total_duration": "trip_duration_minutes",
    "total_passenger": "passenger_count",
    "total_fares": "fare_amount",
    "count_tips": "is_receiving_tip",
    "total_tips": "tip_amount",
    "total_surcharges": "all_surcharge",
    "count_to_airport": "is_trip_using_airport",
    "total_airport_fee": "airport_fee",
}
_AVERAGED_MEASURES = ("duration", "passenger", "fares", "tips")
_ADDITIVE_COLUMNS = (
    "num_trips",
    *_SUMS,
    *(f"known_{measure}" for measure in _AVERAGED_MEASURES),
)


def with_measures(trips: DataFrame) -> DataFrame:
    """Add the derived columns used by the summaries: date, duration, airport and tip flags, and surcharges."""
    return trips.withColumns(
        {
            "date": pickup_date(),
            "trip_duration_minutes": duration_minutes(),
            "is_trip_using_airport": positive_flag("airport_fee"),
            "is_receiving_tip": positive_flag("tip_amount"),
            "all_surcharge": surcharges(),
        }
    )


def trip_totals(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute counts and sums for each group of trips. Spark prunes those that the caller doesn't select."""
    return (
        with_measures(trips)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("num_trips"),
            *(
                F.sum(input_col).alias(output_col)
                for output_col, input_col in _SUMS.items()
            ),
            *(
                F.count(_SUMS[f"total_{measure}"]).alias(f"known_{measure}")
                for measure in _AVERAGED_MEASURES
            ),
        )
    )


def interval_totals(trips: DataFrame) -> DataFrame:
    """Compute totals at a grain that rolls up to both summaries and can be overwritten per load interval."""
    load_day = storage_partition_day(F.col(PICKUP)).alias("load_day")
    totals = trip_totals(trips, load_day, "trip_period", "date", "payment_type")
    return totals.withColumn("interval_start", interval_start(F.col("load_day"))).drop(
        "load_day"
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up ``trip_totals`` rows to a coarser grain."""
    return [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]


def with_averages(totals: DataFrame) -> DataFrame:
    """Add the ``avg_`` columns. Each average ignores nulls and is null if all values are null."""
    return totals.withColumns(
        {
            f"avg_{m}": F.try_divide(f"total_{m}", f"known_{m}")
            for m in _AVERAGED_MEASURES
        }
    )


def summarize_with_top_payment(
    payment_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each group's totals and averages, with one row per payment type tied for most frequent.

    ``payment_totals`` has one row per group and payment type, so window partitions stay small.
    """
    group_window = Window.partitionBy(*keys)
    group_totals = payment_totals.select(
        *keys,
        F.col("payment_type").alias("most_payment_type"),
        (F.col("num_trips") == F.max("num_trips").over(group_window)).alias("leads"),
        *(F.sum(name).over(group_window).alias(name) for name in _ADDITIVE_COLUMNS),
    )
    return with_averages(group_totals.filter("leads").drop("leads"))


def summarize_totals(
    totals: DataFrame, grain: Grain, schema: StructType | None = None
) -> DataFrame:
    """Build summary rows, ordered by date, from totals grouped by at least the grain's key and ``payment_type``.

    Tied payment types each get a row, and null counts as a payment type. Trips with a null date or period
    get one row with a null payment type. Counts that overflow their type in ``schema`` fail the job.
    """
    key = F.col(grain.key)
    payment_type = F.when(key.isNotNull(), F.col("payment_type"))
    keyed_totals = totals.select(
        key.alias("date"), payment_type.alias("payment_type"), *_ADDITIVE_COLUMNS
    )
    # Range-partition by date so the aggregation, the window and the final sort share one shuffle.
    by_payment = (
        keyed_totals.repartitionByRange("date")
        .groupBy("date", "payment_type")
        .agg(*rollup_aggregates())
    )
    columns = [
        (
            checked_int(F.col(field.name), field.name).alias(field.name)
            if field.dataType == INT
            else field.name
        )
        for field in schema or summary_schema(grain.key_type)
    ]
    return (
        summarize_with_top_payment(by_payment, ["date"])
        .select(*columns)
        .orderBy("date")
    )


def summarize(
    trips: DataFrame, grain: Grain, schema: StructType | None = None
) -> DataFrame:
    """Build summary rows from raw trips, including duplicates and negative amounts and durations."""
    return summarize_totals(
        trip_totals(trips, grain.key, "payment_type"), grain, schema
    )
