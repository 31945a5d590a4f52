"""Type 2 slowly changing dimension (SCD2) history of trips, used to reproduce earlier results."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.times import wall_time
from tripledger.operators.admission import loadable_deliveries
from tripledger.operators.corrections import (
    trip_join_condition,
    latest_deliveries,
    trip_key_columns,
)
from tripledger.operators.row_sets import definite_non_matches, possible_matches
from tripledger.schedule import Schedule, in_intervals
from tripledger.schemas import HISTORY_SCHEMA, PICKUP, RAW_COLUMNS
from tripledger.scratch import checkpointed
from tripledger.sources.trip_table import TripTable, collect_load_days
from tripledger.sources.warehouse import Warehouse

HISTORY_TABLE = "trip_history"
_STARTED = "started"


def extend_history(
    warehouse: Warehouse, deliveries: DataFrame, schedule: Schedule
) -> TripTable:
    """Merge deliveries into the history table in chronological order and return the table.

    The history is seeded from the deduplicated raw table, so run this before applying corrections to that table.
    ``valid_from`` is null for seed rows and ``valid_to`` is null for current rows. The merge is idempotent: a
    delivery is ignored for a trip unless it is newer than the trip's last change. Validity ranges are recomputed
    only for the delivered trips, and only changed intervals are rewritten.
    """
    raw = warehouse.raw()
    history = warehouse.trips(HISTORY_TABLE, HISTORY_SCHEMA)
    if not history.notes.get(_STARTED):
        history.commit(
            history.prepare(raw.read_with_archive().distinct().to(HISTORY_SCHEMA)),
            {_STARTED: True},
        )
    incoming = checkpointed(loadable_deliveries(deliveries, schedule, raw.adopt(None)))
    latest = latest_deliveries(incoming)
    candidates = possible_matches(
        incoming, history.read_days(collect_load_days(incoming))
    )
    existing = checkpointed(candidates.join(latest, trip_join_condition(), "left_semi"))
    versions = checkpointed(_apply_version_changes(existing, incoming))
    if days := collect_load_days(versions.filter("is_changed")):
        stored = history.read_days(days)
        replace_condition = [*trip_join_condition(), F.col("valid_to").isNull()]
        unchanged = definite_non_matches(existing, stored).union(
            possible_matches(existing, stored).join(
                latest, replace_condition, "left_anti"
            )
        )
        upserts = versions.filter(in_intervals(F.col(PICKUP), days)).drop("is_changed")
        history.replace_days(days, unchanged.union(upserts), one_pass=True)
    return history


def trips_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return the trip versions valid at ``timestamp``, including deliveries made at exactly that time."""
    has_started, has_ended = (
        F.col(name) <= wall_time(timestamp) for name in ("valid_from", "valid_to")
    )
    is_valid = F.coalesce(has_started, F.lit(True)) & ~F.coalesce(
        has_ended, F.lit(False)
    )
    return warehouse.read(HISTORY_TABLE).filter(is_valid).select(*RAW_COLUMNS)


def _apply_version_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute validity ranges for the current versions and for those added by incoming deliveries.

    This is a gaps-and-islands problem. Each trip has a sequence of steps: its current rows, then each delivery.
    Consecutive steps containing the same row form one version. Window size is bounded by the number of deliveries.
    """
    trip_key = F.struct(*trip_key_columns()).alias("trip")
    state_key = F.struct("trip", "delivered_at").alias("state")
    changes = existing.select(
        trip_key, F.greatest("valid_from", "valid_to").alias("changed_at")
    )
    events = changes.unionByName(
        incoming.select(trip_key, "delivered_at"), allowMissingColumns=True
    )
    # Sort existing rows first so the trip's last change time propagates to all later steps.
    trip_window = Window.partitionBy("trip").orderBy(F.asc_nulls_first("delivered_at"))
    steps = (
        events.groupBy("trip", "delivered_at")
        .agg(F.max("changed_at").alias("changed_at"))
        .withColumn("changed_at", F.first("changed_at").over(trip_window))
        .filter("(delivered_at <= changed_at) is not true")
        .select(
            state_key,
            F.row_number().over(trip_window).alias("step"),
            F.lead("delivered_at").over(trip_window).alias("until"),
        )
    )

    # Stale deliveries have no step, so the inner join drops their rows.
    current = existing.filter(F.col("valid_to").isNull()).withColumnRenamed(
        "valid_to", "delivered_at"
    )
    states = current.union(
        incoming.select(
            *RAW_COLUMNS, F.col("delivered_at").alias("valid_from"), "delivered_at"
        )
    )
    states = states.withColumn("state", F.struct(trip_key, "delivered_at"))
    island_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*RAW_COLUMNS).orderBy("step")
    )
    islands = (
        states.distinct()
        .join(steps, "state")
        .withColumn("run", island_id)
        .groupBy(*RAW_COLUMNS, "run")
    )
    valid_to = F.max_by("until", "step")
    return islands.agg(
        F.min_by("valid_from", "step").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.coalesce(F.min_by("delivered_at", "step"), valid_to)
        .isNotNull()
        .alias("is_changed"),
    ).drop("run")
