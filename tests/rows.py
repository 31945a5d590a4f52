"""Builders for synthetic trip rows, with default values that tests can override."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.schemas import (
    DROPOFF,
    LONG,
    PICKUP,
    RAW_SCHEMA,
    SOURCE_SCHEMA,
    TEXT,
    schema_of,
)
from tripledger.sources.landing import LandingZone
from tripledger.sources.warehouse import Warehouse

NAN = float("nan")
ZONE_SCHEMA = schema_of(
    location_id=LONG, borough=TEXT, zone_name=TEXT, service_zone=TEXT
)
REQUEST_SCHEMA = schema_of(
    run_id=LONG, execution_date=TEXT, start_date=TEXT, end_date=TEXT
)

_TRIP_DEFAULTS = {
    "passenger_count": 1,
    "trip_distance": 2.0,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 15.8,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
}

TimestampLike = str | datetime | None


def at(timestamp: TimestampLike) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def _trip_timestamps(pickup: TimestampLike, minutes: float | None) -> dict:
    has_dropoff = pickup is not None and minutes is not None
    return {
        PICKUP: at(pickup),
        DROPOFF: at(pickup) + timedelta(minutes=minutes) if has_dropoff else None,
    }


def _load_month(pickup: TimestampLike) -> str:
    return f"{at(pickup) - timedelta(hours=23):%Y-%m}" if pickup else "2021-03"


def feed_row(
    pickup: TimestampLike = "2021-03-02 10:00",
    minutes: float | None = 10,
    **changes: object,
) -> dict:
    """Build a monthly source file row. ``file_month`` defaults to the month read by the pickup's load interval."""
    codes = {
        "vendorid": 1,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "file_month": _load_month(pickup),
    }
    return _TRIP_DEFAULTS | _trip_timestamps(pickup, minutes) | codes | changes


def resent_row(
    delivered_at: str, pickup: TimestampLike = "2021-03-02 10:00", **changes: object
) -> dict:
    """Build a source row redelivered at ``delivered_at``."""
    return feed_row(pickup, delivered_at=at(delivered_at), **changes)


def raw_row(
    pickup: TimestampLike = "2021-03-02 10:00",
    minutes: float | None = 10,
    **changes: object,
) -> dict:
    """Build the raw table row produced by loading a ``feed_row`` with the same arguments."""
    codes = {
        "vendor_id": 1,
        "rate_code_id": 1,
        "pu_location_id": 1,
        "do_location_id": 2,
    }
    return (
        _TRIP_DEFAULTS
        | _trip_timestamps(pickup, minutes)
        | codes
        | {"trip_period": _load_month(pickup)}
        | changes
    )


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_file(path: str | Path, table: pa.Table) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def file_table(rows: Iterable[dict]) -> pa.Table:
    """Convert feed rows to an Arrow table with the monthly file schema."""
    return arrow_table(rows, SOURCE_SCHEMA).drop_columns("file_month")


def write_landing_files(landing: LandingZone, *rows: dict) -> None:
    """Write one landing file per ``file_month`` in the rows, overwriting any existing file."""
    for month in {row["file_month"] for row in rows}:
        write_file(
            landing.path(month),
            file_table(row for row in rows if row["file_month"] == month),
        )


def attach(warehouse: Warehouse, rows: Iterable[dict]) -> str:
    """Seed the raw table from an external Parquet file and return the part that references it."""
    path = f"{warehouse.path}-earlier.parquet"
    write_file(path, arrow_table(rows, RAW_SCHEMA))
    warehouse.raw().attach(path)
    return warehouse.raw().parts[-1]


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        df.select(column).toArrow()[column].to_pylist(),
        key=lambda value: (value is not None, value),
    )
