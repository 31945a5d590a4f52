"""The load schedule: half-open intervals from 23:00 to 23:00, identified by their start date."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.logic import any_of
from tripledger.functions.times import CUTOVER_HOUR, load_day, wall_time

ONE_DAY = timedelta(days=1)
_EPOCH = date(1970, 1, 1)

# More range predicates than this make the generated code too large for the JVM to compile.
_MAX_RANGES = 12


def month_of(day: date) -> str:
    """Format a date as the ``yyyy-MM`` string that identifies monthly files and load periods."""
    return f"{day.year:04d}-{day.month:02d}"


def last_day_of(month: str) -> date:
    """Return the last day of a ``yyyy-MM`` month. That day's load interval extends into the next month."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day.replace(day=monthrange(first_day.year, first_day.month)[1])


@dataclass(frozen=True)
class Interval:
    """A half-open range ``[start, end)`` of timezone-naive timestamps. Empty if the bounds are reversed."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("Interval bounds are wall times and take no time zone")

    @classmethod
    def starting_on(cls, day: date) -> Interval:
        """Return the load interval that starts at 23:00 on ``day``."""
        return Schedule(day, day).span

    def holds(self, timestamp: Column) -> Column:
        """Build a predicate that checks whether ``timestamp`` is in the interval. Supports Parquet pushdown."""
        return (timestamp >= wall_time(self.start)) & (timestamp < wall_time(self.end))

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"


@dataclass(frozen=True)
class Schedule:
    """Consecutive load intervals, one starting on each day from ``first_day`` through ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The schedule ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def span(self) -> Interval:
        """The time range from the start of the first interval to the end of the last."""
        cutover = time(CUTOVER_HOUR)
        return Interval(
            datetime.combine(self.first_day, cutover),
            datetime.combine(self.last_day + ONE_DAY, cutover),
        )

    def days(self) -> list[date]:
        """Return the start date of each interval, in ascending order."""
        return [
            self.first_day + ONE_DAY * n
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    def months(self) -> list[str]:
        """Return the distinct months in which intervals start, in ascending order."""
        return sorted({month_of(day) for day in self.days()})

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``load_day`` row per interval."""
        offsets = spark.range(len(self.days()))
        return offsets.select(
            F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias("load_day")
        )


YEAR_2021 = Schedule(date(2021, 1, 1), date(2021, 12, 31))

# All intervals whose adjacent days have four-digit years. Out-of-range pickups are stored with null pickups.
STORED_DAYS = Schedule(date.min + ONE_DAY, date.max - ONE_DAY)


def storage_partition_day(pickup: Column) -> Column:
    """Return the load day used to partition a trip, or null if its pickup is null or outside ``STORED_DAYS``."""
    return F.when(STORED_DAYS.span.holds(pickup), load_day(pickup))


def stretches(days: Iterable[date]) -> list[Schedule]:
    """Merge load days into the fewest contiguous date ranges."""
    days = set(days)
    start_days = sorted(day for day in days if day - ONE_DAY not in days)
    end_days = sorted(day for day in days if day + ONE_DAY not in days)
    return [
        Schedule(start, end) for start, end in zip(start_days, end_days, strict=True)
    ]


def in_intervals(timestamp: Column, days: Collection[date | None]) -> Column:
    """Build a predicate that checks whether ``storage_partition_day(timestamp)`` is in ``days``. Never null.

    Uses range predicates, which scans can push down, for up to ``_MAX_RANGES`` ranges and a set lookup otherwise.
    """
    sorted_days = sorted(day for day in days if day is not None)
    date_ranges = stretches(sorted_days)
    if len(date_ranges) <= _MAX_RANGES:
        is_match = any_of(
            date_range.span.holds(timestamp) for date_range in date_ranges
        )
    else:
        epoch_days = [(day - _EPOCH).days for day in sorted_days]
        is_match = Schedule(sorted_days[0], sorted_days[-1]).span.holds(
            timestamp
        ) & F.unix_date(load_day(timestamp)).isin(epoch_days)
    predicate = timestamp.isNotNull() & is_match
    if None in days:
        return predicate | timestamp.isNull() | ~STORED_DAYS.span.holds(timestamp)
    return predicate
