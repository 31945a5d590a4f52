"""Tests for reading monthly files with schema drift (names, types, column order) and filtering the rows to load."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    at,
    feed_row,
    file_table,
    create_df,
    write_landing_files,
    raw_row,
    values,
    write_file,
)
from tripledger.operators.admission import (
    LOSSLESS_RULES,
    SCHEDULED_RULES,
    LoadRules,
    loadable_trips,
)
from tripledger.operators.conform import BadSchemaError, align_schema, conform
from tripledger.schedule import YEAR_2021
from tripledger.schemas import PICKUP, RAW_SCHEMA, SOURCE_SCHEMA
from tripledger.session import setting
from tripledger.sources.landing import SOURCE_COLUMN_NAMES


def conform_rows(spark, *rows):
    return conform(align_schema(create_df(spark, rows, SOURCE_SCHEMA)))


def cast_columns(table, **types):
    return table.cast(
        pa.schema(
            [(field.name, types.get(field.name, field.type)) for field in table.schema]
        )
    )


def test_rounds_fares_and_converts_nan_to_null(spark):
    fares = [NAN, None, -2.5, -0.5, 2.5, 12.49, 12.5]
    trips_df = conform_rows(
        spark, *(feed_row(fare_amount=fare, tip_amount=NAN) for fare in fares)
    )
    assert trips_df.schema.toNullable() == RAW_SCHEMA
    assert values(trips_df, "fare_amount") == [None, None, -3, -1, 3, 12, 13]
    assert set(values(trips_df, "tip_amount")) == {None}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("change", "column"),
    [
        ({"fare_amount": 2147483647.5}, "fare_amount"),
        ({"passenger_count": float("inf")}, "passenger_count"),
        ({"vendorid": -(2**31) - 1}, "vendor_id"),
    ],
)
def test_overflow_error_includes_column_name(spark, ansi, change, column):
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        Exception, match=f"overflow in {column}"
    ):
        conform_rows(spark, feed_row(**change)).collect()


def test_rejects_missing_and_ambiguous_columns(spark):
    source_df = create_df(spark, [feed_row()], SOURCE_SCHEMA)
    with pytest.raises(BadSchemaError, match="missing: airport_fee, extra"):
        align_schema(source_df.drop("extra", "airport_fee"))
    with pytest.raises(BadSchemaError, match="Several columns stand for vendorid"):
        align_schema(source_df.withColumn("vendor_id", source_df.vendorid))


def test_files_with_schema_drift_conform_to_same_rows(spark, landing):
    baseline = file_table([feed_row("2021-03-14 02:30", airport_fee=None)])
    files = {
        "2021-01": baseline,
        "2021-02": baseline.rename_columns(
            {name.lower(): name for name in SOURCE_COLUMN_NAMES}
        ),
        "2021-03": baseline.select(baseline.column_names[::-1]).append_column(
            "added.column", pa.array([1])
        ),
        "2021-04": cast_columns(
            baseline,
            vendorid=pa.int32(),
            passenger_count=pa.int64(),
            payment_type=pa.float64(),
        ),
        "2021-05": cast_columns(baseline, **{PICKUP: pa.timestamp("us", "UTC")}),
        "2021-06": cast_columns(baseline, **{PICKUP: pa.timestamp("ms")}),
        "2021-07": baseline.drop_columns("airport_fee").append_column(
            "Airport_fee", pa.nulls(1)
        ),
        "2021-08": baseline,
        "2021-09": cast_columns(baseline, **{PICKUP: pa.timestamp("ns")}),
    }
    for month, table in files.items():
        write_file(landing.path(month), table)
    expected = [
        raw_row("2021-03-14 02:30", airport_fee=None, trip_period=month)
        for month in files
    ]
    assert landing.months() == list(files)
    assert_same_rows(conform(landing.read_months(files)), create_df(spark, expected))


@pytest.mark.parametrize("unit", ["ms", "us", "ns"])
def test_rejects_timestamps_stored_as_integers(landing, unit):
    timestamp_table = cast_columns(
        file_table([feed_row()]), **{PICKUP: pa.timestamp(unit)}
    )
    write_file(
        landing.path("2021-03"), cast_columns(timestamp_table, **{PICKUP: pa.int64()})
    )
    with pytest.raises(BadSchemaError, match=f"unit of time is unknown for {PICKUP}"):
        landing.read_months(["2021-03"])


MONTH_BOUNDARY_PICKUPS = [
    ("2021-01", "2021-01-01 22:59:59"),
    ("2021-01", "2021-01-31 22:59:59.999999"),
    ("2021-01", "2021-01-31 23:00:00"),
    ("2021-01", "2021-02-01 00:30:00"),
    ("2021-01", "2021-02-01 23:00:00"),
    ("2021-01", None),
    ("2021-02", "2021-02-01 10:00:00"),
    ("2021-02", "2021-02-01 23:00:00"),
    ("2021-02", "2021-01-31 23:30:00"),
    ("2021-02", "2021-01-31 22:59:59"),
]
FROM_STARTING_MONTH = {1: "2021-01", 2: "2021-01", 3: "2021-01", 7: "2021-02"}
FROM_BOTH_MONTHS = FROM_STARTING_MONTH | {6: "2021-01", 8: "2021-01"}


@pytest.mark.parametrize(
    ("rules", "periods", "fare"),
    [
        (SCHEDULED_RULES, FROM_STARTING_MONTH, 13.0),
        (LoadRules(whole_fares=False), FROM_STARTING_MONTH, 12.5),
        (LoadRules(complete_boundary=True), FROM_BOTH_MONTHS, 13.0),
        (LOSSLESS_RULES, FROM_BOTH_MONTHS, 12.5),
    ],
)
def test_month_boundary_and_rounding_rules_are_independent(spark, rules, periods, fare):
    rows = [
        feed_row(pickup, file_month=month, vendorid=n, fare_amount=12.5)
        for n, (month, pickup) in enumerate(MONTH_BOUNDARY_PICKUPS)
    ]
    trips_df = loadable_trips(
        align_schema(create_df(spark, rows, SOURCE_SCHEMA)), YEAR_2021, rules
    )
    expected = [(n, period, fare) for n, period in periods.items()]
    assert_same_rows(
        trips_df.select("vendor_id", "trip_period", "fare_amount"), expected
    )


def test_published_files_round_trip(spark, landing):
    source_df = create_df(
        spark,
        [feed_row("2021-01-05"), feed_row("2021-02-05", extra=NAN), feed_row(None)],
        SOURCE_SCHEMA,
    )
    landing.publish(source_df)
    assert set(SOURCE_COLUMN_NAMES) <= set(landing.read_file("2021-01").columns)
    assert landing.read_all().dtypes == source_df.dtypes
    assert_same_rows(landing.read_all(), source_df.replace(NAN, None))
    assert_same_rows(landing.read_months(landing.months()), align_schema(source_df))


def test_rows_with_invalid_file_month_round_trip(spark, landing):
    source_df = create_df(
        spark,
        [feed_row(file_month=month) for month in ("2021-03", "2021-3", "../x")],
        SOURCE_SCHEMA,
    )
    landing.publish(source_df)
    assert landing.months() == ["2021-03"]
    assert_same_rows(landing.read_all(), source_df)


def test_publish_does_not_overwrite_existing_files(spark, landing):
    write_landing_files(landing, feed_row("2021-02-05"))
    with pytest.raises(FileExistsError, match="2021-02"):
        landing.publish(
            create_df(
                spark, [feed_row("2021-01-06"), feed_row("2021-02-06")], SOURCE_SCHEMA
            )
        )
    assert values(landing.read_months(landing.months()), PICKUP) == [at("2021-02-05")]
