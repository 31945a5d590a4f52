"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Meter timestamps have no time zone. Functions such as ``timestampdiff`` and ``date_trunc`` first convert to the
session time zone, which shifts values around daylight saving transitions, so they are avoided here.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hour at which one load interval ends and the next begins.
CUTOVER_HOUR = 23

# The only accepted formats: yyyy-MM, yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
MONTH_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
DATE_PATTERN = MONTH_PATTERN + "-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def wall_time(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret a naive datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def from_epoch(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", microseconds, wall_time(datetime(1970, 1, 1)))


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {count} HOURS")


def seconds(count: int) -> Column:
    return F.expr(f"INTERVAL {count} SECONDS")


def midnight(day: Column) -> Column:
    """Return the timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def load_day(moment: Column) -> Column:
    """Return the start date of the load interval containing ``moment``."""
    return F.date_sub(moment.cast("date"), (F.hour(moment) < CUTOVER_HOUR).cast("int"))


def interval_start(day: Column) -> Column:
    """Return the start timestamp of the load interval that begins on ``day``."""
    return midnight(day) + hours(CUTOVER_HOUR)


def month_key(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed fractional minutes, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def strict_month(text: Column) -> Column:
    """Return ``text`` if it is a valid month in exactly ``yyyy-MM`` format, otherwise null."""
    return _null_unless_matches(text, MONTH_PATTERN)


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def strict_time(text: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    return _null_unless_matches(text, TIME_PATTERN).try_cast("timestamp_ntz")
