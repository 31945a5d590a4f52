"""Rules for selecting the monthly files and rows that are eligible for loading."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_load_day
from tripledger.functions.times import month_key, wall_time
from tripledger.operators.conform import align_schema, conform
from tripledger.schedule import ONE_DAY, Interval, Schedule, month_of
from tripledger.schemas import PICKUP


@dataclass(frozen=True)
class LoadRules:
    """Options for the two potentially lossy steps of a load. The defaults match the scheduled run.

    Attributes:
        complete_boundary: An interval normally reads only the file of the month it starts in, so trips
            before 23:00 on a month's first day are never loaded. If set, it also reads the month it ends in.
        whole_fares: Round fares to whole numbers.
    """

    complete_boundary: bool = False
    whole_fares: bool = True

    def months_read(self, days: Iterable[date]) -> dict[str, Interval]:
        """Map each file month read by the intervals starting on ``days`` to the span of the intervals that read it."""
        days_by_month = defaultdict(list)
        for day in sorted(days):
            days_by_month[month_of(day)].append(day)
            if self.complete_boundary:
                days_by_month[month_of(day + ONE_DAY)].append(day)
        return {
            month: Schedule(start_days[0], start_days[-1]).span
            for month, start_days in days_by_month.items()
        }


SCHEDULED_RULES = LoadRules()
LOSSLESS_RULES = LoadRules(complete_boundary=True, whole_fares=False)


def is_loadable(schedule: Schedule, rules: LoadRules = SCHEDULED_RULES) -> Column:
    """Return a predicate for rows whose pickup falls in a scheduled interval that reads their ``file_month``.

    The month is constant within a file, so this constant-folds to a time range filter that is pushed down to the scan.
    """
    spans = rules.months_read(schedule.days())

    def lookup_bound(bounds: Iterable[datetime]) -> Column:
        return F.map_from_arrays(F.lit(list(spans)), F.array(*map(wall_time, bounds)))[
            F.col("file_month")
        ]

    start = lookup_bound(span.start for span in spans.values())
    end = lookup_bound(span.end for span in spans.values())
    return (
        schedule.span.holds(F.col(PICKUP))
        & (F.col(PICKUP) >= start)
        & (F.col(PICKUP) < end)
    )


def loadable_trips(
    aligned: DataFrame,
    schedule: Schedule,
    rules: LoadRules = SCHEDULED_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the conformed rows covered by the schedule, including duplicates.

    ``trip_period`` is the month in which the row's interval starts.
    """
    period = (
        month_key(pickup_load_day()) if rules.complete_boundary else F.col("file_month")
    )
    return conform(
        aligned.filter(is_loadable(schedule, rules)), period, rules.whole_fares, keep
    )


def loadable_deliveries(
    deliveries: DataFrame, schedule: Schedule, rules: LoadRules = SCHEDULED_RULES
) -> DataFrame:
    """Return the conformed rows from later deliveries that the schedule covers, keeping ``delivered_at``."""
    aligned = align_schema(deliveries, keep=["file_month", "delivered_at"])
    return loadable_trips(aligned, schedule, rules, keep=["delivered_at"])
