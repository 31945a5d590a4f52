"""Test audits and reports on small datasets against hand-calculated results."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    ZONE_SCHEMA,
    arrow_table,
    at,
    feed_row,
    raw_row,
    resent_row,
    write_file,
)
from tripledger import catalog
from tripledger.schemas import DELIVERY_SCHEMA, RAW_SCHEMA, SOURCE_SCHEMA

MAY, JUNE = "2021-05-01", "2021-06-01"


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name, raw=(), source=(), resent=(), zones=()):
        write_file(tmp_path / "raw_trip_data.parquet", arrow_table(raw, RAW_SCHEMA))
        write_file(
            tmp_path / "source_trips.parquet", arrow_table(source, SOURCE_SCHEMA)
        )
        write_file(
            tmp_path / "resent_trips.parquet", arrow_table(resent, DELIVERY_SCHEMA)
        )
        write_file(tmp_path / "taxi_zones.parquet", arrow_table(zones, ZONE_SCHEMA))
        return catalog.queries()[query_name](spark, str(tmp_path))

    return run_query


def test_completeness_counts_each_trip_in_its_first_delivery(result_of):
    resent = [
        resent_row(MAY, tip_amount=5.0),
        resent_row(MAY, vendorid=2),
        resent_row(JUNE, vendorid=2),
    ]
    resent += [
        resent_row(JUNE, vendorid=None),
        resent_row(JUNE, total_amount=-15.8),
        resent_row(JUNE, None),
    ]
    actual = result_of("delivery_completeness", source=[feed_row()] * 2, resent=resent)
    expected = [
        ("2021-03", None, 1, 1, 0.25),
        ("2021-03", at(MAY), 1, 2, 0.5),
        ("2021-03", at(JUNE), 2, 4, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_corrected_columns_use_latest_delivery_and_skip_ambiguous_trips(result_of):
    raw = [
        raw_row(),
        raw_row(),
        raw_row(vendor_id=2, tip_amount=None),
        raw_row(vendor_id=3),
    ]
    resent = [
        resent_row(MAY, fare_amount=50.0),
        resent_row(JUNE, tip_amount=0.5, store_and_fwd_flag="Y"),
    ]
    resent += [resent_row(MAY, vendorid=2), resent_row(MAY, vendorid=4, tip_amount=9.0)]
    resent += [resent_row(MAY, vendorid=3, tip_amount=tip) for tip in (7.0, 8.0)]
    expected = [
        ("2021-03", "tip_amount", 2, -1.5 + 2.0),
        ("2021-03", "store_and_fwd_flag", 1, None),
    ]
    assert_same_rows(result_of("corrected_columns", raw=raw, resent=resent), expected)


def test_summary_blind_spots_reports_missing_values_and_partial_surcharges(result_of):
    raw = [
        raw_row(),
        raw_row(minutes=None, congestion_surcharge=None, airport_fee=None),
    ]
    raw += [
        raw_row(improvement_surcharge=None, passenger_count=None),
        raw_row(trip_period=None, fare_amount=None),
    ]
    expected = [
        ("2021-03", 3, 1, 1, 0, 0, 2, 1, 0.3 + 2.5),
        (None, 1, 0, 0, 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(result_of("summary_blind_spots", raw=raw), expected)


def test_each_reversal_cancels_one_matching_trip(result_of):
    raw = (
        [raw_row()] * 3
        + [raw_row(total_amount=-15.8)] * 2
        + [raw_row(total_amount=-7.9)]
    )
    raw += [
        raw_row(vendor_id=None),
        raw_row(vendor_id=None, total_amount=-15.8),
        raw_row(None, total_amount=-15.8),
    ]
    expected = [(date(2021, 3, 2), 8, 2, 2, 2, 31.6), (None, 1, 0, 1, 0, 0.0)]
    assert_same_rows(result_of("net_of_reversals", raw=raw), expected)


def test_drift_compares_each_file_only_with_previous_month(result_of):
    january = [
        feed_row("2021-01-05", passenger_count=passengers) for passengers in (1, None)
    ]
    february = [feed_row("2021-02-05", passenger_count=NAN)] * 3 + [
        feed_row("2021-02-05", store_and_fwd_flag="n")
    ]
    actual = result_of(
        "monthly_file_drift", source=[*january, *february, feed_row("2021-04-05")]
    )
    drifted = [
        ("2021-02", "passenger_count", 0.25, 0),
        ("2021-02", "store_and_fwd_flag", 0.25, 1),
    ]
    unchanged = [
        ("2021-02", name, 0.0, 0)
        for name in ("vendorid", "ratecodeid", "pulocationid", "payment_type")
    ]
    assert_same_rows(actual, drifted + unchanged)


def test_grain_bridge_reports_cross_month_periods_and_tied_payment_types(result_of):
    raw = [
        raw_row(),
        raw_row(payment_type=None),
        raw_row("2021-04-01 10:00"),
        raw_row(None, trip_period="trial"),
    ]
    expected = [("2021-03", 3, 2, 2, 4), ("2021-04", 0, 1, 0, 1), ("trial", 1, 0, 0, 0)]
    assert_same_rows(result_of("summary_grain_bridge", raw=raw), expected)


def test_late_rows_are_classified_as_unloadable_known_refused_or_open(result_of):
    unloadable = [
        resent_row(MAY, None),
        resent_row(MAY, "2021-04-05", file_month="2021-03"),
    ]
    known = [resent_row(MAY, fare_amount=10.4)] * 3
    refused = [resent_row(MAY, "2021-03-01 23:00")]
    resent = [*unloadable, *known, *refused, resent_row(JUNE, "2021-03-02 23:00")]
    expected = [("2021-03", at(MAY), 2, 3, 1, 0), ("2021-03", at(JUNE), 0, 0, 0, 1)]
    assert_same_rows(
        result_of("late_rows_refused", raw=[raw_row()], resent=resent), expected
    )


def test_restated_dates_include_stored_trips_from_both_overlapping_intervals(result_of):
    raw = [
        raw_row(),
        raw_row("2021-03-02 23:30"),
        raw_row("2021-03-03 10:00"),
        raw_row("2021-03-10 10:00"),
    ]
    resent = [
        resent_row(MAY, payment_type=2, fare_amount=4.5),
        resent_row(JUNE, payment_type=2, fare_amount=5.0),
    ]
    resent += [
        resent_row(MAY, "2021-03-03 10:00"),
        resent_row(MAY, "2021-03-10 23:30", payment_type=None),
    ]
    resent.append(resent_row(MAY, "2021-03-20", fare_amount=NAN))
    expected = [
        (date(2021, 3, 2), 2, 3, 20.0, 25.0, False),
        (date(2021, 3, 10), 1, 2, 10.0, 20.0, True),
    ]
    expected.append((date(2021, 3, 20), 0, 1, None, None, True))
    assert_same_rows(
        result_of("daily_summary_changes", raw=raw, resent=resent), expected
    )


def test_daily_trend_windows_use_calendar_days_and_months(result_of):
    raw = [raw_row("2021-02-25")] * 4 + [
        raw_row("2021-03-03", fare_amount=None),
        *[raw_row("2021-03-04")] * 2,
    ]
    expected = [
        (date(2021, 2, 25), 4, 4 / 7, None, 40.0),
        (date(2021, 3, 3), 1, 5 / 7, None, None),
    ]
    expected.append((date(2021, 3, 4), 2, 3 / 7, 0.5, 20.0))
    assert_same_rows(result_of("daily_trend", raw=[*raw, raw_row(None)]), expected)
