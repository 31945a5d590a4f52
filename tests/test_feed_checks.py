"""Tests for file and row validation before a load."""

from pathlib import Path

from tests.compare import assert_same_rows
from tests.rows import NAN, ZONE_SCHEMA, feed_row, file_table, create_df, write_file
from tripledger.audits.feed import check_files
from tripledger.plans.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    quarantine_bad_trips,
)
from tripledger.schemas import SOURCE_SCHEMA


def test_each_file_is_validated_independently_and_in_full(landing):
    valid_table = file_table([feed_row(), feed_row()])
    files = [
        valid_table,
        file_table([]),
        valid_table.drop_columns(["vendorid", "extra"]),
        valid_table,
        valid_table,
        valid_table,
    ]
    months = [f"2021-{number:02d}" for number in range(1, 8)]
    for month, table in zip(months, files, strict=False):
        write_file(landing.path(month), table)
    # Simulate corruption: a zero-byte file, a truncated file, and a file with a valid footer but corrupt pages.
    content = Path(landing.path("2021-01")).read_bytes()
    corrupt_pages = content[:4] + b"\xff" * 90 + content[94:]
    for month, corrupt_content in zip(
        months[3:6], [b"", content[:-20], corrupt_pages], strict=True
    ):
        Path(landing.path(month)).write_bytes(corrupt_content)
    expected = [
        ("2021-01", "ok", None, 2),
        ("2021-02", "ok", None, 0),
        ("2021-03", "bad_schema", "extra,vendorid", 2),
        *((month, "unreadable", None, None) for month in months[3:6]),
        ("2021-07", "missing", None, None),
    ]
    assert_same_rows(check_files(landing, months), expected)


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, warehouse, any_join
):
    boundary_row = feed_row(minutes=24 * 60, trip_distance=200.0, fare_amount=0.0)
    invalid_row = feed_row(
        minutes=-1, trip_distance=NAN, fare_amount=None, dolocationid=3
    )
    source_df = create_df(
        spark, [boundary_row, boundary_row, invalid_row, feed_row(None)], SOURCE_SCHEMA
    )
    counts_df = quarantine_bad_trips(
        warehouse,
        source_df,
        create_df(spark, [{"location_id": n} for n in (1, 2)], ZONE_SCHEMA),
    )
    accepted_df, quarantined_df = (
        warehouse.table(name).read() for name in (ACCEPTED_TABLE, QUARANTINE_TABLE)
    )
    assert_same_rows(accepted_df.union(quarantined_df.drop("reasons")), source_df)
    assert_same_rows(
        quarantined_df.select("reasons"),
        [("bad_time",), ("bad_time,bad_distance,bad_fare,unknown_zone",)],
    )
    expected = {"bad_time": 2, "bad_distance": 1, "bad_fare": 1, "unknown_zone": 1}
    assert_same_rows(
        counts_df, [("2021-03", *reason_count) for reason_count in expected.items()]
    )
