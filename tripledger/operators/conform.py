"""Conform trip files to the raw table schema, handling drift in column names, types and order.

This takes two steps. ``align_schema`` is lossless and lets files with different schemas be unioned and filtered.
``conform`` rounds and downcasts, so it runs after the filter: a bad value only fails a load that includes its row.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tripledger.functions.logic import any_of
from tripledger.functions.numbers import (
    checked_int,
    exceeds_int,
    nan_to_null,
    round_half_away,
)
from tripledger.functions.times import from_epoch
from tripledger.schemas import (
    DOUBLE,
    FILE_COLUMNS,
    INT,
    LONG,
    RAW_SCHEMA,
    SOURCE_SCHEMA,
    WALL_TIME,
)

_SOURCE_FIELDS = [field for field in RAW_SCHEMA if field.name != "trip_period"]
ALIGNED_COLUMNS = tuple(field.name for field in _SOURCE_FIELDS)


class BadSchemaError(ValueError):
    """Raised when a required column is missing or duplicated, or a timestamp is numeric with an unknown unit."""


def _normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores, so that VendorID matches vendor_id."""
    return name.replace("_", "").lower()


def missing_columns(names: Iterable[str]) -> list[str]:
    """Return the required source columns missing from ``names``, in alphabetical order."""
    present = {_normalize_column_name(name) for name in names}
    return sorted(
        name for name in FILE_COLUMNS if _normalize_column_name(name) not in present
    )


def numeric_time_columns(schema: StructType) -> list[str]:
    """Return the pickup and dropoff time columns that have a numeric type."""
    time_cols = {
        _normalize_column_name(field.name)
        for field in _SOURCE_FIELDS
        if field.dataType == WALL_TIME
    }
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if _normalize_column_name(name) in time_cols]


def check_schema(schema: StructType) -> None:
    """Raise ``BadSchemaError`` if a required column is missing or duplicated, or a time column is numeric."""
    names = schema.names
    if numeric_cols := numeric_time_columns(schema):
        raise BadSchemaError(
            f"The unit of time is unknown for {', '.join(numeric_cols)}"
        )
    if missing := missing_columns(names):
        raise BadSchemaError(f"Required columns are missing: {', '.join(missing)}")
    name_counts = Counter(map(_normalize_column_name, names))
    if duplicates := [
        name for name in FILE_COLUMNS if name_counts[_normalize_column_name(name)] > 1
    ]:
        raise BadSchemaError(f"Several columns stand for {', '.join(duplicates)}")


def _cast_to_wide_type(source_field: StructField, target_type: DataType) -> Column:
    value = F.col(source_field.name)
    if target_type == WALL_TIME and isinstance(source_field.dataType, TimestampType):
        # Some writers store wall-clock times as UTC instants. A cast would shift them to the session time zone.
        return from_epoch(F.unix_micros(value))
    if target_type == INT and isinstance(source_field.dataType, IntegralType):
        return value.cast("long")
    if target_type in (INT, DOUBLE):
        return nan_to_null(value.cast("double"))
    return value.cast(target_type.simpleString())


def align_schema(df: DataFrame, keep: Sequence[str] = ("file_month",)) -> DataFrame:
    """Rename and reorder columns to match the raw table, widening types and replacing NaN with null.

    Other columns are dropped unless listed in ``keep``.
    """
    check_schema(df.schema)
    fields_by_name = {_normalize_column_name(field.name): field for field in df.schema}
    columns = [
        _cast_to_wide_type(
            fields_by_name[_normalize_column_name(field.name)], field.dataType
        ).alias(field.name)
        for field in _SOURCE_FIELDS
    ]
    return df.select(*columns, *keep)


def _round_integer_columns(aligned: DataFrame, whole_fares: bool) -> dict[str, Column]:
    names = [field.name for field in _SOURCE_FIELDS if field.dataType == INT]
    if whole_fares:
        names.append("fare_amount")
    return {
        name: (
            F.col(name)
            if aligned.schema[name].dataType == LONG
            else round_half_away(F.col(name))
        )
        for name in names
    }


def has_overflow(aligned: DataFrame, whole_fares: bool = True) -> Column:
    """Return a non-null predicate for rows on which ``conform`` would fail with an integer overflow."""
    return any_of(
        map(exceeds_int, _round_integer_columns(aligned, whole_fares).values())
    ).eqNullSafe(True)


def conform(
    aligned: DataFrame,
    period: Column | None = None,
    whole_fares: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast aligned rows to the raw table schema and append the columns in ``keep``.

    Integer columns, and fares if ``whole_fares`` is set, are rounded half away from zero and fail on
    overflow. ``trip_period`` is set to ``period``, which defaults to ``file_month``. Strings are unchanged.
    """
    rounded_cols = _round_integer_columns(aligned, whole_fares)

    def cast_field(field: StructField) -> Column | str:
        if field.name not in rounded_cols:
            return field.name
        return (
            checked_int(F.col(field.name), field.name)
            .cast(field.dataType.simpleString())
            .alias(field.name)
        )

    rounded = aligned.withColumns(
        rounded_cols
        | {"trip_period": F.col("file_month") if period is None else period}
    )
    return rounded.select(*map(cast_field, RAW_SCHEMA), *keep)


def to_source_schema(aligned: DataFrame) -> DataFrame:
    """Convert aligned rows back to the source column names and types that the source audits expect."""
    return aligned.withColumnsRenamed(
        dict(zip(ALIGNED_COLUMNS, FILE_COLUMNS, strict=True))
    ).to(SOURCE_SCHEMA)
