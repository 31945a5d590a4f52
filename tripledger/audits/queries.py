"""Query entry points that run each audit against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.audits import deliveries, duplicates, feed, intervals, reconciliation
from tripledger.operators.profile import column_profile
from tripledger.schedule import YEAR_2021
from tripledger.sources.datasets import (
    load_runs,
    read_raw_trips,
    resent_trips,
    source_trips,
)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column types and value counts of each monthly file."""
    return column_profile(source_trips(spark, data_dir), "file_month")


def unloaded_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's loadable rows and the rows the schedule excludes, by reason."""
    return feed.classify_source_rows(source_trips(spark, data_dir), YEAR_2021)


def fare_rounding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding fares in staging affects each month's revenue and trip count."""
    return feed.rounding_effect(source_trips(spark, data_dir), YEAR_2021)


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile itemized charges with the billed total, by file and vendor."""
    return feed.charge_discrepancies(source_trips(spark, data_dir))


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each file's code columns."""
    return feed.code_drift(source_trips(spark, data_dir), YEAR_2021)


def interval_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load or skip decision for each interval of the year."""
    return intervals.interval_decisions(read_raw_trips(spark, data_dir), YEAR_2021)


def interval_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source trips by load interval, period and calendar date."""
    return intervals.interval_dates(source_trips(spark, data_dir))


def run_request_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each load request against the raw table."""
    return intervals.request_decisions(
        load_runs(spark, data_dir), read_raw_trips(spark, data_dir)
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts a catch-up run would produce for each interval."""
    return intervals.catch_up_counts(
        source_trips(spark, data_dir), read_raw_trips(spark, data_dir), YEAR_2021
    )


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive intervals that were never loaded."""
    return intervals.find_load_gaps(
        read_raw_trips(spark, data_dir), source_trips(spark, data_dir), YEAR_2021
    )


def interval_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded interval's row count with its weekday baseline."""
    return intervals.volume_alerts(read_raw_trips(spark, data_dir))


def reconcile_source_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unexpected and duplicate raw rows for each interval."""
    return reconciliation.compare_source_to_raw(
        source_trips(spark, data_dir), read_raw_trips(spark, data_dir), YEAR_2021
    )


def late_rows_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new rows in each late delivery that the insert-once rule would refuse."""
    return deliveries.delivery_fates(
        resent_trips(spark, data_dir), read_raw_trips(spark, data_dir), YEAR_2021
    )


def daily_summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary dates that merging late rows would restate."""
    return deliveries.restated_dates(
        read_raw_trips(spark, data_dir), resent_trips(spark, data_dir), YEAR_2021
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of each period's trips received after its original file and each late delivery."""
    return deliveries.measure_completeness(
        source_trips(spark, data_dir), resent_trips(spark, data_dir), YEAR_2021
    )


def corrected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that resent trips would apply, with the net change, per period and column."""
    return deliveries.correction_changes(
        read_raw_trips(spark, data_dir), resent_trips(spark, data_dir), YEAR_2021
    )


def summary_grain_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip counts between the monthly summary and the daily summary totals."""
    return reconciliation.reconcile_summary_grains(read_raw_trips(spark, data_dir))


def summary_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips excluded from each monthly summary metric by missing values, and sum the omitted surcharges."""
    return reconciliation.count_missing_measures(read_raw_trips(spark, data_dir))


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with an MD5 surrogate key."""
    return duplicates.with_row_key(read_raw_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of source rows that a load deduplicates into a single row."""
    return duplicates.find_duplicate_trips(source_trips(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source trips that were sent multiple times with slightly different pickup times."""
    return duplicates.find_clock_shifted_duplicates(source_trips(spark, data_dir))


def candidate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key could serve as the raw table's primary key."""
    return duplicates.profile_candidate_keys(read_raw_trips(spark, data_dir))
