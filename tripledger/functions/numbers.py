"""Rounding, narrowing casts and NaN handling that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def nan_to_null(value: Column) -> Column:
    """Replace NaN, the feed's missing value, with null. Spark propagates NaN in sums and sorts it above any number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and return a double.

    Equivalent to ``round(value)``, but avoids its per-row decimal conversion.
    """
    rounded_half_even = F.rint(value)
    return F.when(
        F.abs(value - rounded_half_even) == 0.5, value + F.signum(value) * 0.5
    ).otherwise(rounded_half_even)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, as a double."""
    return round_half_away(amount * 100)


def exceeds_int(whole: Column) -> Column:
    """Return whether an integral value is outside the 32-bit ``int`` range."""
    return ~whole.between(INT_MIN, INT_MAX)


def checked_int(whole: Column, column_name: str) -> Column:
    """Cast an integral value to ``int``. On overflow, fail the job with an error that names the column."""
    return F.when(
        exceeds_int(whole), F.raise_error(f"Integer overflow in {column_name}")
    ).otherwise(whole.cast("int"))
