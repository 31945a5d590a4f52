"""Order-insensitive result comparison, with a tolerance for differences caused by floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripledger.operators.summaries import DAILY, MONTHLY
from tripledger.sources.warehouse import Warehouse
from tripledger.sql_parts import PICKUP_DATE, summary

TABLES = (
    "source_trips",
    "resent_trips",
    "raw_trip_data",
    "staged_trips",
    "load_runs",
    "taxi_zones",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple, float_mask: list[bool]) -> tuple:
    exact_keys = [
        repr(value)
        for value, is_float in zip(row, float_mask, strict=True)
        if not is_float
    ]
    float_keys = [
        (1, repr(value), 0.0) if value is None or math.isnan(value) else (0, "", value)
        for value, is_float in zip(row, float_mask, strict=True)
        if is_float
    ]
    return exact_keys, float_keys


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual: object, expected: object, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, counting duplicates and ignoring order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*actual, *expected, strict=True)
    ]
    for rows in (actual, expected):
        rows.sort(key=lambda row: _sort_key(row, float_mask))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_same_rows(actual, expected, tolerance)


def assert_summaries_current(warehouse: Warehouse) -> None:
    """Assert that the daily and monthly summaries match a DuckDB recomputation from the raw table and its archive."""
    with duckdb.connect() as connection:
        connection.register("trips", warehouse.raw().read_with_archive().toArrow())
        for grain, key in ((DAILY, PICKUP_DATE), (MONTHLY, "trip_period")):
            assert_same_rows(
                warehouse.summary(grain).read(),
                pa.table(connection.sql(summary("trips", key))),
            )
