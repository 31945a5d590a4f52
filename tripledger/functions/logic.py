"""Helpers for combining boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return ~any_of(F.col(column).isNull() for column in columns)
