"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tripledger.sql_parts import (
    RAW_TRIPS_AFTER_CATCHUP,
    INTERVAL_START,
    LOADABLE,
    PICKUP_DATE,
    build_conformed_subquery,
    number,
    summary,
)

STREAM_INSERT_ONCE = f"SELECT * FROM {RAW_TRIPS_AFTER_CATCHUP}"

STREAM_FIRST_DELIVERY_WINS = f"""
    SELECT interval_start, earliest AS delivered_at,
           count(DISTINCT t) FILTER (t.delivered_at = earliest) AS inserted_rows,
           count(*) FILTER (t.delivered_at > earliest) AS refused_rows
    FROM (SELECT *, {INTERVAL_START} AS interval_start,
                 min(delivered_at) OVER (PARTITION BY {INTERVAL_START}) AS earliest
          FROM {build_conformed_subquery("resent_trips", LOADABLE, also="delivered_at")}) t
    GROUP BY interval_start, earliest"""

STREAM_DISTINCT_TRIPS = (
    f"SELECT DISTINCT * FROM {build_conformed_subquery('resent_trips')}"
)

STREAM_DAILY_TRIPS = summary("raw_trip_data", PICKUP_DATE)

STREAM_INTERVAL_TOTALS = f"""
    SELECT {INTERVAL_START} AS interval_start, {INTERVAL_START} + INTERVAL 24 HOUR AS interval_end,
           count(*) AS num_trips, count(*) FILTER ({number("tip_amount")} > 0) AS count_tips,
           count(*) FILTER ({number("airport_fee")} > 0) AS count_to_airport,
           sum({number("fare_amount")}) AS total_fares
    FROM source_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

STREAM_BOROUGH_DEMAND = f"""
    SELECT date_trunc('hour', tpep_pickup_datetime) - to_hours(hours_back) AS window_start, borough,
           count(*) AS num_trips, sum({number("fare_amount")}) AS total_fares
    FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM source_trips WHERE tpep_pickup_datetime IS NOT NULL)
    LEFT JOIN taxi_zones ON location_id = pulocationid
    GROUP BY ALL"""
