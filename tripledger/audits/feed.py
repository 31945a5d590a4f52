"""Data quality checks on the monthly source files before loading."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_date
from tripledger.functions.numbers import (
    to_cents,
    finite_or_null,
    nan_to_null,
    round_half_away,
)
from tripledger.functions.times import month_key, wall_time
from tripledger.operators.admission import is_loadable
from tripledger.operators.conform import (
    ALIGNED_COLUMNS,
    align_schema,
    missing_columns,
    numeric_time_columns,
)
from tripledger.operators.profile import column_profile
from tripledger.schedule import Schedule
from tripledger.schemas import CHARGES, DOUBLE, LONG, PICKUP, TEXT, schema_of
from tripledger.session import run_concurrently, create_local_dataframe
from tripledger.sources.landing import CorruptFileError, LandingZone

FILE_CHECK_SCHEMA = schema_of(
    file_month=TEXT, status=TEXT, missing_columns=TEXT, row_count=LONG
)
CODE_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "payment_type",
)


def check_files(landing: LandingZone, months: Iterable[str]) -> DataFrame:
    """Report the status of each month's file: 'missing', 'unreadable', 'bad_schema' or 'ok'.

    Each file is fully scanned in its own Spark job, so corruption anywhere in it is detected without
    aborting the checks of the other files.
    """

    def check_file(month: str) -> tuple:
        try:
            trips = landing.read_file(month)
            with landing.reporting_damage(month):
                row_count = column_profile(trips).first().row_count
        except FileNotFoundError:
            return month, "missing", None, None
        except CorruptFileError:
            return month, "unreadable", None, None
        missing = missing_columns(trips.columns)
        status = "bad_schema" if missing or numeric_time_columns(trips.schema) else "ok"
        return month, status, ",".join(missing) or None, row_count

    return create_local_dataframe(
        landing.spark,
        run_concurrently(landing.spark, check_file, months),
        FILE_CHECK_SCHEMA,
    )


def classify_source_rows(source: DataFrame, schedule: Schedule) -> DataFrame:
    """Total each file's rows and fares by load status: 'loadable', or the reason no scheduled run will load them."""
    pickup = F.col(PICKUP)
    load_status = (
        F.when(pickup.isNull(), "no_pickup")
        .when(pickup < wall_time(schedule.span.start), "before_schedule")
        .when(pickup >= wall_time(schedule.span.end), "after_schedule")
        .when(is_loadable(schedule), "loadable")
        .when(F.col("file_month") == month_key(pickup_date()), "boundary_gap")
        .otherwise("wrong_file")
    )
    return source.groupBy("file_month", load_status.alias("fate")).agg(
        F.count("*").alias("row_count"),
        F.sum(nan_to_null(F.col("fare_amount"))).alias("total_fares"),
    )


def rounding_effect(source: DataFrame, schedule: Schedule) -> DataFrame:
    """Measure, per file, how rounding fares in staging changes revenue and merges trips that differ only by cents."""
    fare = F.col("fare_amount")
    unrounded = align_schema(source).filter(is_loadable(schedule)).distinct()
    non_fare_cols = [name for name in ALIGNED_COLUMNS if name != "fare_amount"]
    rounded = unrounded.groupBy(
        "file_month", *non_fare_cols, round_half_away(fare).alias("whole_fare")
    ).agg(
        F.count("*").alias("exact_rows"),
        F.count_if(fare != F.rint(fare)).alias("changed_rows"),
        F.sum(fare).alias("exact_fares"),
    )
    return rounded.groupBy("file_month").agg(
        F.sum("exact_rows").alias("exact_rows"),
        F.sum("changed_rows").alias("changed_rows"),
        F.count("*").alias("rounded_rows"),
        F.sum("exact_fares").alias("exact_fares"),
        F.sum("whole_fare").alias("rounded_fares"),
    )


def charge_discrepancies(source: DataFrame) -> DataFrame:
    """Count mismatches between billed totals and summed charges, with the net gap in cents, per file and vendor."""

    def to_long_cents(name: str) -> Column:
        return to_cents(F.col(name)).cast("long")

    amounts = source.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("total_amount", *CHARGES)}
    )
    gap_cents = to_long_cents("total_amount") - sum(
        F.zeroifnull(to_long_cents(name)) for name in CHARGES
    )
    return (
        amounts.select("file_month", "vendorid", gap_cents.alias("gap"))
        .groupBy("file_month", "vendorid")
        .agg(
            F.count("*").alias("row_count"),
            F.count("gap").alias("checked_rows"),
            F.count_if(F.col("gap") != 0).alias("mismatch_rows"),
            F.zeroifnull(F.sum("gap")).alias("net_gap_cents"),
        )
    )


def _value_counts(source: DataFrame) -> DataFrame:
    """Count rows per file, code column and value in one scan. Values are cast to string only after aggregation."""
    double_cols = [
        name for name in CODE_COLUMNS if source.schema[name].dataType == DOUBLE
    ]
    codes = source.withColumns({name: nan_to_null(F.col(name)) for name in double_cols})
    column_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in CODE_COLUMNS)
    )
    counts = codes.groupingSets(
        [["file_month", name] for name in CODE_COLUMNS], "file_month", *CODE_COLUMNS
    ).agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    value = F.coalesce(*(F.col(name).cast("string") for name in CODE_COLUMNS))
    return counts.select("file_month", "column_name", value.alias("value"), "rows")


def _join_previous_month(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` count per file and key as ``now``, with the previous month's count as ``before``."""
    shifted = counts.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
    month = month_key(
        F.add_months(F.col("file_month").try_cast("date"), F.col("shift"))
    )
    return shifted.groupBy(month.alias("file_month"), *keys).agg(
        F.sum(F.when(F.col("shift") == 0, F.col("rows")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("shift") == 1, F.col("rows")).otherwise(0)).alias("before"),
    )


def code_drift(source: DataFrame, schedule: Schedule) -> DataFrame:
    """Measure each code column's month-over-month distribution drift and count its new values.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for no values in common.
    """
    scheduled_rows = source.filter(F.col("file_month").isin(schedule.months()))
    file_totals = _join_previous_month(
        scheduled_rows.groupBy("file_month").agg(F.count("*").alias("rows"))
    )
    file_totals = file_totals.filter(F.least("now", "before") > 0).toDF(
        "file_month", "all_now", "all_before"
    )
    value_counts = _join_previous_month(
        _value_counts(scheduled_rows), "column_name", "value"
    )
    share_diff = F.abs(
        F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before")
    )
    # The totals are safe to broadcast: there is at most one row per scheduled month.
    return (
        value_counts.join(F.broadcast(file_totals), "file_month")
        .groupBy("file_month", "column_name")
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("drift"),
            F.count_if(F.col("before") == 0).alias("new_values"),
        )
    )
