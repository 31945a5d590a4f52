"""Restate previously loaded intervals, which scheduled runs never modify."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators import corrections
from tripledger.operators.admission import (
    LoadRules,
    loadable_deliveries,
    loadable_trips,
)
from tripledger.operators.conform import align_schema
from tripledger.operators.row_sets import count_copies, find_new_trips
from tripledger.operators.sizing import materialize_in_small_partitions
from tripledger.plans.boundary import half_delivered
from tripledger.plans.catch_up import rows_of_days, trips_of_days
from tripledger.plans.refresh import refresh_summaries
from tripledger.schedule import Schedule, in_intervals, month_of
from tripledger.schemas import PICKUP, RAW_COLUMNS
from tripledger.scratch import checkpointed
from tripledger.sources.landing import LandingZone
from tripledger.sources.trip_table import TripTable, collect_load_days
from tripledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorrectionCounts:
    """Counts of resent trips that an upsert replaced, added or left unchanged."""

    replaced: int = 0
    added: int = 0
    unchanged: int = 0


def append_new_trips(table: TripTable, trips: DataFrame) -> list[str]:
    """Append distinct trips not already in the table, comparing only against the intervals they fall in."""
    return table.append(
        find_new_trips(trips, table.read_days(collect_load_days(trips)))
    )


def merge_late_rows(
    warehouse: Warehouse,
    deliveries: DataFrame,
    schedule: Schedule,
    rules: LoadRules | None = None,
) -> int:
    """Append loadable late-arriving rows with no exact match in the raw table and return the number added.

    A trip resent with a different amount is appended as a new row. Use ``apply_corrections`` to replace it.
    """
    raw = warehouse.raw()
    added_count = raw.read(
        append_new_trips(
            raw, loadable_trips(align_schema(deliveries), schedule, raw.adopt(rules))
        )
    ).count()
    log.info("Added %d late rows", added_count)
    return added_count


def apply_corrections(
    warehouse: Warehouse,
    deliveries: DataFrame,
    schedule: Schedule,
    rules: LoadRules | None = None,
) -> CorrectionCounts:
    """Upsert each trip's latest delivery, replacing all existing rows for that trip.

    Only changed intervals are rewritten, and they are committed atomically.
    """
    raw = warehouse.raw()
    incoming = loadable_deliveries(deliveries, schedule, raw.adopt(rules))
    latest = corrections.latest_deliveries(incoming)
    versions = checkpointed(corrections.latest_versions(incoming, latest))
    outcomes = corrections.count_outcomes(
        versions, raw.read_days(collect_load_days(versions)), latest
    ).collect()

    if days := {
        day for row in outcomes if row.outcome != "unchanged" for day in row.load_days
    }:
        unchanged = raw.read_days(days).join(
            latest, corrections.trip_join_condition(), "left_anti"
        )
        raw.replace_days(
            days,
            unchanged.unionByName(versions.filter(in_intervals(F.col(PICKUP), days))),
        )
    result = CorrectionCounts(**{row.outcome: row.trips for row in outcomes})
    log.info("%s", result)
    return result


def reload_period(
    warehouse: Warehouse,
    landing: LandingZone,
    period: str,
    schedule: Schedule,
    rules: LoadRules | None = None,
) -> None:
    """Overwrite a ``yyyy-MM`` period of the raw table from its current source file and refresh the summaries.

    Trips in other periods are not rewritten.
    """
    days = [day for day in schedule.days() if month_of(day) == period]
    if not days:
        raise ValueError(
            f"{period!r} is not a yyyy-MM month of the schedule {schedule.span}"
        )
    if not landing.has(period):
        raise FileNotFoundError(
            f"No file to reload {period} from: {landing.path(period)}"
        )
    raw = warehouse.raw()
    rules = raw.adopt(rules)
    raw.note_awaited(days, half_delivered(landing, days, rules))
    raw.replace_period(period, trips_of_days(landing, days, rules))
    refresh_summaries(warehouse)


def repair_intervals(
    warehouse: Warehouse,
    landing: LandingZone,
    schedule: Schedule,
    rules: LoadRules | None = None,
) -> list[date]:
    """Repair partially loaded or double-loaded intervals, refresh the summaries and return the changed days.

    Each loaded interval is deduplicated and backfilled with missing source rows. Only duplicates are removed, so
    late-arriving rows are preserved. A trip with a stored version absent from the source files is treated as
    corrected and is not backfilled. Empty intervals are left to the catch-up job.
    """
    raw = warehouse.raw()
    loaded_days = set(schedule.days()) - raw.empty_days(schedule)
    inputs = rows_of_days(landing, loaded_days, raw.adopt(rules)), raw.read_days(
        loaded_days
    )
    mismatches = materialize_in_small_partitions(
        count_copies(*inputs).filter("offered_copies = 0 or stored_copies != 1"),
        *inputs,
    )
    corrected_keys = (
        mismatches.filter("offered_copies = 0")
        .select(*corrections.trip_key_columns())
        .distinct()
    )
    missing_rows = mismatches.filter("stored_copies = 0").join(
        corrected_keys, corrections.trip_join_condition(), "left_anti"
    )
    days_with_duplicates = collect_load_days(mismatches.filter("stored_copies > 1"))
    if days := sorted(days_with_duplicates | collect_load_days(missing_rows)):
        raw.replace_days(
            days_with_duplicates,
            raw.read_days(days_with_duplicates)
            .distinct()
            .union(missing_rows.select(*RAW_COLUMNS)),
        )
    refresh_summaries(warehouse)
    log.info("Mended %d of %d loaded intervals", len(days), len(loaded_days))
    return days
