"""Audits of late-arriving deliveries and the impact of merging them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tripledger.functions.measures import pickup_date, pickup_load_day
from tripledger.operators import corrections
from tripledger.operators.admission import (
    is_loadable,
    loadable_deliveries,
    loadable_trips,
)
from tripledger.operators.conform import align_schema
from tripledger.operators.row_sets import count_copies, possible_matches, find_new_trips
from tripledger.schedule import ONE_DAY, Schedule, in_intervals
from tripledger.schemas import PICKUP, RAW_COLUMNS, RAW_SCHEMA
from tripledger.sources.trip_table import collect_load_days


def _filter_to_delivered_intervals(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """Filter raw trips to the intervals that contain delivered trips, using bounds that allow predicate pushdown."""
    return raw.filter(in_intervals(F.col(PICKUP), collect_load_days(delivered)))


def delivery_fates(resent: DataFrame, raw: DataFrame, schedule: Schedule) -> DataFrame:
    """Count each late delivery's rows as unloadable, already stored, refused by the insert-once rule or insertable."""
    delivery_keys = ["file_month", "delivered_at"]
    aligned = align_schema(resent, keep=delivery_keys)
    trips = loadable_trips(aligned, schedule, keep=delivery_keys)
    raw = _filter_to_delivered_intervals(raw, trips)

    # Stored rows are treated as a delivery with a null file_month.
    combined = trips.unionByName(possible_matches(trips, raw), allowMissingColumns=True)
    # Each window partition has one row per delivery. Putting the pickup time first keeps the sort cheap.
    is_stored = F.bool_or(F.isnull("file_month")).over(
        Window.partitionBy(PICKUP, *RAW_COLUMNS)
    )
    new_rows = (
        combined.groupBy(*delivery_keys, *RAW_COLUMNS)
        .count()
        .withColumn("is_new", ~is_stored)
        .filter("is_new")
    )
    new_per_day = new_rows.groupBy(
        *delivery_keys, pickup_load_day().alias("load_day")
    ).agg(F.sum("count").alias("new"))
    loaded_days = (
        raw.select(pickup_load_day().alias("load_day"))
        .distinct()
        .withColumn("is_loaded", F.lit(True))
    )

    totals = aligned.groupBy(*delivery_keys).agg(
        F.count("*").alias("delivered"),
        F.count_if(is_loadable(schedule)).alias("loadable"),
    )
    counts = totals.unionByName(
        new_per_day.join(loaded_days, "load_day", "left"), allowMissingColumns=True
    )
    new_count = F.zeroifnull(F.sum("new"))
    refused_count = F.zeroifnull(F.sum(F.when(F.col("is_loaded"), F.col("new"))))
    return counts.groupBy(*delivery_keys).agg(
        (F.sum("delivered") - F.sum("loadable")).alias("unloadable_rows"),
        (F.sum("loadable") - new_count).alias("known_rows"),
        refused_count.alias("refused_rows"),
        (new_count - refused_count).alias("open_rows"),
    )


def restated_dates(raw: DataFrame, resent: DataFrame, schedule: Schedule) -> DataFrame:
    """Return before and after totals for each daily summary date that merging late rows would change."""
    delivered = loadable_trips(align_schema(resent), schedule)
    # The schedule limits the number of dates collected. Each date overlaps two load intervals.
    affected_dates = {
        day for (day,) in delivered.select(pickup_date()).distinct().collect()
    }
    raw = raw.filter(
        in_intervals(
            F.col(PICKUP), affected_dates | {day - ONE_DAY for day in affected_dates}
        )
    )
    late_trips = find_new_trips(delivered, raw)
    trips = raw.withColumn("is_stored", F.lit(True)).unionByName(
        late_trips.withColumn("is_stored", F.lit(False))
    )
    payments = trips.groupBy(pickup_date().alias("date"), "payment_type").agg(
        F.count_if("is_stored").alias("trips_before"),
        F.count("*").alias("trips_after"),
        F.sum(F.when(F.col("is_stored"), F.col("fare_amount"))).alias("fares_before"),
        F.sum("fare_amount").alias("fares_after"),
    )

    def is_modal(count_col: str) -> Column:
        return (F.col(count_col) > 0) & (
            F.col(count_col) == F.max(count_col).over(Window.partitionBy("date"))
        )

    by_date = payments.withColumn(
        "lead_changed", is_modal("trips_before") != is_modal("trips_after")
    ).groupBy("date")
    return by_date.agg(
        *(
            F.sum(name).alias(name)
            for name in ("trips_before", "trips_after", "fares_before", "fares_after")
        ),
        F.bool_or("lead_changed").alias("modal_changed"),
    ).filter(F.col("trips_after") > F.col("trips_before"))


def measure_completeness(
    source: DataFrame, resent: DataFrame, schedule: Schedule
) -> DataFrame:
    """Measure each period's completeness after its original file (null ``delivered_at``) and each late delivery.

    A trip is counted only in its first delivery, so duplicates and corrections add nothing. Because each interval
    is loaded only once, ``known_share`` is an upper bound on the completeness of a load run at that time.
    """
    combined = loadable_trips(align_schema(source), schedule).unionByName(
        loadable_deliveries(resent, schedule), allowMissingColumns=True
    )
    first_seen = F.when(F.count("delivered_at") == F.count("*"), F.min("delivered_at"))
    trips = combined.groupBy("trip_period", *corrections.trip_key_columns()).agg(
        first_seen.alias("delivered_at")
    )
    period_window = Window.partitionBy("trip_period")
    known_trips = F.sum("new_trips").over(
        period_window.orderBy(F.asc_nulls_first("delivered_at"))
    )
    return (
        trips.groupBy("trip_period", "delivered_at")
        .agg(F.count("*").alias("new_trips"))
        .withColumns(
            {
                "known_trips": known_trips,
                "known_share": known_trips / F.sum("new_trips").over(period_window),
            }
        )
    )


def correction_changes(
    raw: DataFrame, resent: DataFrame, schedule: Schedule
) -> DataFrame:
    """Count the stored trips that their latest delivery would update, with the net change, per period and column.

    Trips with multiple distinct rows on either side are ambiguous and are excluded. ``net_change`` treats
    null numbers as 0 and is null for string columns.
    """
    delivered = loadable_deliveries(resent, schedule)
    latest = corrections.latest_deliveries(delivered)
    stored = _filter_to_delivered_intervals(raw, delivered).join(
        latest, corrections.trip_join_condition(), "left_semi"
    )
    copy_counts = count_copies(corrections.latest_versions(delivered, latest), stored)

    def unique_row_or_null(count_col: str) -> Column:
        is_present = F.col(count_col) > 0
        return F.when(
            F.count_if(is_present) == 1,
            F.max(F.when(is_present, F.struct(*RAW_COLUMNS))),
        )

    def diff_field(field: StructField) -> Column:
        old = F.col("old")[field.name]
        new = F.col("new")[field.name]
        is_numeric = isinstance(field.dataType, NumericType)
        delta = (
            F.zeroifnull(new.cast("double")) - F.zeroifnull(old)
            if is_numeric
            else F.lit(None)
        )
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(field.name).alias("column_name"), delta.alias("amount")),
        )

    trips = copy_counts.groupBy(*corrections.trip_key_columns()).agg(
        unique_row_or_null("stored_copies").alias("old"),
        unique_row_or_null("offered_copies").alias("new"),
    )
    return (
        trips.filter(F.col("old") != F.col("new"))
        .select(
            "new.trip_period",
            F.inline(F.array_compact(F.array(*map(diff_field, RAW_SCHEMA)))),
        )
        .groupBy("trip_period", "column_name")
        .agg(F.count("*").alias("changed_trips"), F.sum("amount").alias("net_change"))
    )
