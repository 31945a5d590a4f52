"""Reports on payment types, tipping, reversals and fare outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.measures import pickup_date
from tripledger.functions.numbers import to_cents
from tripledger.operators.joins import broadcast_if_small
from tripledger.operators.order_statistics import values_at_positions
from tripledger.operators.summaries import Grain, trip_totals
from tripledger.schemas import DROPOFF, PICKUP, ROUTE
from tripledger.scratch import checkpointed

TIP_BAND_PERCENT, TOP_TIP_BAND = 5, 50
MIN_ROUTE_FARES = 10
OUTLIER_IQR_MULTIPLIER = 3


def _share_within(partition_key: str) -> Column:
    return F.col("num_trips") / F.sum("num_trips").over(
        Window.partitionBy(partition_key)
    )


def payment_ranks(trips: DataFrame, grain: Grain) -> DataFrame:
    """Compute each payment type's trip count, rank and share per date or period. Ties share a rank."""
    counts = trip_totals(trips, grain.key, "payment_type")
    return counts.select(
        grain.key,
        "payment_type",
        "num_trips",
        F.rank()
        .over(Window.partitionBy(grain.key).orderBy(F.desc("num_trips")))
        .alias("payment_rank"),
        _share_within(grain.key).alias("trip_share"),
    )


def tip_bands(trips: DataFrame) -> DataFrame:
    """Count trips per payment type in 5-point tip percentage bands, with a final band for 50% and above.

    Amounts are converted to whole cents so floating-point error cannot put an exact 20% tip in the band below.
    """
    amounts = trips.select(
        "payment_type",
        to_cents(F.col("fare_amount")).alias("fare"),
        to_cents(F.col("tip_amount")).alias("tip"),
    ).filter((F.col("fare") > 0) & (F.col("tip") >= 0))
    band_index = F.least(
        100 * F.col("tip") / (TIP_BAND_PERCENT * F.col("fare")),
        F.lit(TOP_TIP_BAND // TIP_BAND_PERCENT),
    )
    counts = amounts.groupBy(
        "payment_type", (band_index.cast("int") * TIP_BAND_PERCENT).alias("band")
    ).agg(F.count("*").alias("num_trips"))
    return counts.withColumn("trip_share", _share_within("payment_type"))


def trips_net_of_reversals(trips: DataFrame) -> DataFrame:
    """Compute daily trip counts excluding voided trips, which the summaries double-count.

    A reversal cancels one row of the same trip with exactly the opposite total. These rows are
    interchangeable, so the pair count is min(charges, reversals) and no row-level join is needed.
    """
    total = F.col("total_amount")
    key_columns = ["vendor_id", PICKUP, DROPOFF, *ROUTE]
    counts = trips.groupBy(*key_columns, F.abs(total).alias("amount")).agg(
        F.count("*").alias("rows"),
        F.count_if(total > 0).alias("charges"),
        F.count_if(total < 0).alias("reversals"),
    )
    pair_count = F.when(
        all_not_null(*key_columns), F.least("charges", "reversals")
    ).otherwise(0)
    return counts.groupBy(pickup_date().alias("date")).agg(
        F.sum("rows").alias("row_count"),
        F.sum(pair_count).alias("cancelled_pairs"),
        F.sum(F.col("reversals") - pair_count).alias("open_reversals"),
        F.sum(F.col("rows") - F.col("reversals") - pair_count).alias("net_trips"),
        F.sum(
            F.when(pair_count > 0, pair_count * F.col("amount")).otherwise(0.0)
        ).alias("cancelled_amount"),
    )


def fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is more than three interquartile ranges below Q1 or above Q3 for their route."""
    group_size, fare, q1, q3 = map(
        F.col, ("group_size", "fare_amount", "q1_fare", "q3_fare")
    )
    positions = {
        "q1_fare": F.ceil(group_size / 4),
        "q3_fare": F.ceil(3 * group_size / 4),
    }
    quartiles = values_at_positions(trips, ROUTE, "fare_amount", positions).filter(
        group_size >= MIN_ROUTE_FARES
    )
    iqr_margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    return (
        trips.join(broadcast_if_small(checkpointed(quartiles)), list(ROUTE))
        .filter((fare < q1 - iqr_margin) | (fare > q3 + iqr_margin))
        .select("vendor_id", PICKUP, *ROUTE, fare, q1, q3)
    )
