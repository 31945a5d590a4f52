"""Streaming trip aggregations whose output tables don't depend on arrival order or batch boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.times import CUTOVER_HOUR
from tripledger.operators.conform import align_schema
from tripledger.operators.joins import broadcast_if_small
from tripledger.operators.summaries import DAILY, Grain, summarize_totals, trip_totals
from tripledger.schemas import PICKUP, RAW_SCHEMA, SOURCE_SCHEMA
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import (
    UNTIL_CAUGHT_UP,
    TriggerConfig,
    read_file_stream,
    start_table_overwrite_stream,
)

CONTROL_TOTALS_TABLE = "source_interval_totals"
BOROUGH_DEMAND_TABLE = "borough_demand"


def start_summary_stream(
    warehouse: Warehouse,
    raw_path: str,
    grain: Grain = DAILY,
    pace: TriggerConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain a summary table that matches a full rebuild from all raw trip files received so far.

    The state holds totals by payment type, so a type's summary row is dropped once it is no longer the most common.
    """
    schema = warehouse.summary(grain).schema

    def build_summary(totals: DataFrame) -> DataFrame:
        return summarize_totals(totals, grain, schema)

    trips = read_file_stream(warehouse.spark, raw_path, RAW_SCHEMA, pace)
    return start_table_overwrite_stream(
        trip_totals(trips, grain.key, "payment_type"),
        build_summary,
        warehouse,
        grain.table,
        pace,
    )


def _build_trip_and_fare_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("num_trips"), F.sum("fare_amount").alias("total_fares")


def start_control_totals_stream(
    warehouse: Warehouse, source_path: str, pace: TriggerConfig = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain control totals of all incoming source trips per load interval, for load reconciliation."""
    trips = align_schema(
        read_file_stream(warehouse.spark, source_path, SOURCE_SCHEMA, pace)
    )
    totals = trips.groupBy(
        F.window(PICKUP, "1 day", "1 day", f"{CUTOVER_HOUR} hours")
    ).agg(
        *_build_trip_and_fare_aggregates(),
        F.count_if(F.col("tip_amount") > 0).alias("count_tips"),
        F.count_if(F.col("airport_fee") > 0).alias("count_to_airport"),
    )

    def flatten_window(totals_df: DataFrame) -> DataFrame:
        bounds = F.col("window.start").alias("interval_start"), F.col(
            "window.end"
        ).alias("interval_end")
        return totals_df.select(
            *bounds, "num_trips", "count_tips", "count_to_airport", "total_fares"
        )

    return start_table_overwrite_stream(
        totals, flatten_window, warehouse, CONTROL_TOTALS_TABLE, pace
    )


def start_borough_demand_stream(
    warehouse: Warehouse,
    source_path: str,
    zones: DataFrame,
    pace: TriggerConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain trip counts and fare totals per pickup borough over three-hour windows that slide hourly.

    Trips are pre-aggregated by hour, so only the hourly totals are expanded into their three overlapping windows.
    """
    boroughs = broadcast_if_small(
        zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    )
    trips = align_schema(
        read_file_stream(warehouse.spark, source_path, SOURCE_SCHEMA, pace)
    )
    trips_with_borough = trips.join(boroughs, "pu_location_id", "left")
    hourly_totals = trips_with_borough.groupBy(
        F.window(PICKUP, "1 hour").alias("hour"), "borough"
    ).agg(*_build_trip_and_fare_aggregates())

    def aggregate_sliding_windows(hourly_df: DataFrame) -> DataFrame:
        windowed_df = hourly_df.withColumn(
            "window_start", F.window("hour.start", "3 hours", "1 hour").start
        )
        return windowed_df.groupBy("window_start", "borough").agg(
            F.sum("num_trips").alias("num_trips"),
            F.sum("total_fares").alias("total_fares"),
        )

    return start_table_overwrite_stream(
        hourly_totals, aggregate_sliding_windows, warehouse, BOROUGH_DEMAND_TABLE, pace
    )
