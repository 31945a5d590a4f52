"""Trip reports by zone and route. Zone attributes are joined after aggregation, never to individual trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.logic import all_not_null
from tripledger.functions.times import midnight
from tripledger.operators.summaries import (
    rollup_aggregates,
    summarize_with_top_payment,
    trip_totals,
    with_averages,
)
from tripledger.schemas import DROPOFF, PICKUP, ROUTE

TOP_ROUTES = 10


def _with_zone(
    df: DataFrame, zones: DataFrame, location_col: str, **attributes: str
) -> DataFrame:
    """Left join zone attributes, given as ``alias=column``, on ``location_col``. Unmatched locations get nulls."""
    zone_lookup = zones.select(
        "location_id",
        *(F.col(column).alias(alias) for alias, column in attributes.items())
    )
    return df.join(
        zone_lookup, F.col(location_col) == F.col("location_id"), "left"
    ).drop("location_id")


def zone_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize trips by month and pickup zone, with one row per payment type tied for most frequent."""
    keys = ["trip_period", "pu_location_id"]
    summary = summarize_with_top_payment(
        trip_totals(trips, *keys, "payment_type"), keys
    )
    return _with_zone(
        summary, zones, "pu_location_id", borough="borough", zone_name="zone_name"
    ).select(
        *keys,
        "borough",
        "zone_name",
        "num_trips",
        "avg_duration",
        "total_fares",
        "total_tips",
        "most_payment_type"
    )


def busiest_routes(
    trips: DataFrame, zones: DataFrame, top_n: int = TOP_ROUTES
) -> DataFrame:
    """Return the ``top_n`` routes by trip count for each period, including ties."""
    routes = trip_totals(
        trips.filter(all_not_null("trip_period", *ROUTE)), "trip_period", *ROUTE
    )
    rank = F.rank().over(Window.partitionBy("trip_period").orderBy(F.desc("num_trips")))
    routes = routes.withColumn("route_rank", rank).filter(F.col("route_rank") <= top_n)
    routes = _with_zone(routes, zones, "pu_location_id", pu_zone="zone_name")
    routes = _with_zone(routes, zones, "do_location_id", do_zone="zone_name")
    return routes.select(
        "trip_period",
        *ROUTE,
        "pu_zone",
        "do_zone",
        "num_trips",
        "total_fares",
        "route_rank"
    )


def airport_directions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by period and airport direction: 'from', 'to', 'between' or 'none'.

    ``fee_trips`` matches the summaries, which identify airport trips by a fee that is charged on pickups only.
    """
    routes = trip_totals(trips, "trip_period", *ROUTE)
    routes = _with_zone(routes, zones, "pu_location_id", pickup_kind="service_zone")
    routes = _with_zone(routes, zones, "do_location_id", dropoff_kind="service_zone")
    from_airport = F.col("pickup_kind") == "airport"
    to_airport = F.col("dropoff_kind") == "airport"
    direction = (
        F.when(from_airport & to_airport, "between")
        .when(from_airport, "from")
        .when(to_airport, "to")
        .otherwise("none")
    )
    totals = routes.groupBy("trip_period", direction.alias("direction")).agg(
        *rollup_aggregates()
    )
    return with_averages(totals).select(
        "trip_period",
        "direction",
        "num_trips",
        F.col("count_to_airport").alias("fee_trips"),
        "total_airport_fee",
        "avg_fares",
    )


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Count hourly pickups and dropoffs per zone. A high daily ``running_net`` indicates a buildup of idle cabs."""
    events = [
        F.struct(
            F.col(location).alias("location_id"),
            F.col(time).alias("at"),
            F.lit(time == PICKUP).alias("leaves"),
        )
        for location, time in zip(ROUTE, (PICKUP, DROPOFF), strict=True)
    ]
    hourly_counts = (
        trips.select(F.inline(F.array(*events)))
        .filter(all_not_null("location_id", "at"))
        .groupBy(
            "location_id",
            F.col("at").cast("date").alias("date"),
            F.hour("at").alias("hour"),
        )
        .agg(
            F.count_if("leaves").alias("pickups"),
            F.count_if(~F.col("leaves")).alias("dropoffs"),
        )
    )
    cumulative_window = Window.partitionBy("location_id", "date").orderBy("hour")
    return hourly_counts.select(
        "location_id",
        (midnight(F.col("date")) + F.make_dt_interval(F.lit(0), "hour")).alias(
            "hour_start"
        ),
        "pickups",
        "dropoffs",
        F.sum(F.col("dropoffs") - F.col("pickups"))
        .over(cumulative_window)
        .alias("running_net"),
    )
