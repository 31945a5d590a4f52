"""DuckDB reference queries that define the expected results of the exact reports."""

from tripledger.sql_parts import DURATION, PICKUP_DATE

TRIP_MEASURES = f"""
    SELECT *, {PICKUP_DATE} AS date, {DURATION} AS trip_duration_minutes,
           (airport_fee > 0 IS TRUE)::INT AS is_trip_using_airport, (tip_amount > 0 IS TRUE)::INT AS is_receiving_tip,
           improvement_surcharge + congestion_surcharge AS all_surcharge
    FROM raw_trip_data"""

PAYMENT_RANK_DAILY = f"""
    SELECT *, (rank() OVER (PARTITION BY date ORDER BY num_trips DESC))::INT AS payment_rank
    FROM (SELECT {PICKUP_DATE} AS date, payment_type, count(*) AS num_trips FROM raw_trip_data GROUP BY ALL)"""

PAYMENT_RANK_MONTHLY = """
    SELECT *, (rank() OVER (PARTITION BY trip_period ORDER BY num_trips DESC))::INT AS payment_rank,
           num_trips / sum(num_trips) OVER (PARTITION BY trip_period) AS trip_share
    FROM (SELECT trip_period, payment_type, count(*) AS num_trips FROM raw_trip_data GROUP BY ALL)"""

TIP_RATE_BANDS = """
    WITH amounts AS (
        SELECT payment_type, round(fare_amount * 100)::BIGINT AS fare, round(tip_amount * 100)::BIGINT AS tip
        FROM raw_trip_data),
    bands AS (
        SELECT payment_type, least((20 * tip) // fare * 5, 50)::INT AS band, count(*) AS num_trips
        FROM amounts WHERE fare > 0 AND tip >= 0 GROUP BY ALL)
    SELECT *, num_trips / sum(num_trips) OVER (PARTITION BY payment_type) AS trip_share FROM bands"""

_TRIP_KEY = "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id"
NET_OF_REVERSALS = f"""
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {_TRIP_KEY}, total_amount) AS nth FROM raw_trip_data),
    charges AS (SELECT {_TRIP_KEY}, nth, -total_amount AS total_amount, true AS is_paired FROM numbered n
                WHERE n.total_amount > 0)
    SELECT {PICKUP_DATE} AS date, count(*) AS row_count, count(is_paired) AS cancelled_pairs,
           count(*) FILTER (total_amount < 0 AND is_paired IS NULL) AS open_reversals,
           row_count - 2 * cancelled_pairs - open_reversals AS net_trips,
           coalesce(sum(-total_amount) FILTER (is_paired), 0) AS cancelled_amount
    FROM numbered LEFT JOIN charges USING ({_TRIP_KEY}, nth, total_amount) GROUP BY 1"""

ROUTE_FARE_OUTLIERS = """
    WITH routes AS (
        SELECT pu_location_id, do_location_id, list(fare_amount ORDER BY fare_amount) AS fares, count(*) AS n
        FROM raw_trip_data WHERE fare_amount IS NOT NULL GROUP BY ALL),
    quartiles AS (
        SELECT pu_location_id, do_location_id, fares[(n + 3) // 4] AS q1_fare, fares[(3 * n + 3) // 4] AS q3_fare
        FROM routes WHERE n >= 10)
    SELECT vendor_id, tpep_pickup_datetime, pu_location_id, do_location_id, fare_amount, q1_fare, q3_fare
    FROM raw_trip_data JOIN quartiles USING (pu_location_id, do_location_id)
    WHERE fare_amount < q1_fare - 3 * (q3_fare - q1_fare) OR fare_amount > q3_fare + 3 * (q3_fare - q1_fare)"""

SUMMARY_ROLLUP = f"""
    SELECT CASE grouping(trip_period, date, payment_type)
               WHEN 7 THEN 'total' WHEN 3 THEN 'period' WHEN 1 THEN 'date' ELSE 'payment' END AS grain,
           trip_period, date, payment_type, count(*) AS num_trips, sum(fare_amount) AS total_fares,
           sum(tip_amount) AS total_tips, avg({DURATION}) AS avg_duration
    FROM (SELECT *, {PICKUP_DATE} AS date FROM raw_trip_data)
    GROUP BY ROLLUP (trip_period, date, payment_type) HAVING count(*) > 0"""

WEEKDAY_HOUR_PROFILE = f"""
    SELECT isodow(tpep_pickup_datetime)::INT AS pickup_weekday, hour(tpep_pickup_datetime)::INT AS pickup_hour,
           count(*) AS num_trips, avg({DURATION}) AS avg_duration, avg(fare_amount) AS avg_fares,
           count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share
    FROM raw_trip_data WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

DAILY_TREND = f"""
    WITH days AS (
        SELECT {PICKUP_DATE} AS date, count(*) AS trips, sum(fare_amount) AS fares
        FROM raw_trip_data WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
    SELECT date, trips AS num_trips,
           (SELECT sum(trips) / 7 FROM days e WHERE e.date BETWEEN d.date - 6 AND d.date) AS avg_trips_7d,
           trips / (SELECT trips FROM days e WHERE e.date = d.date - 7) AS week_ratio,
           (SELECT sum(fares) FROM days e WHERE e.date BETWEEN date_trunc('month', d.date) AND d.date)
               AS fares_month_to_date
    FROM days d"""

DAILY_DURATION_PERCENTILES = f"""
    SELECT date, count(*) AS num_trips, quantile_cont(minutes, 0.5) AS p50_duration,
           quantile_cont(minutes, 0.9) AS p90_duration, quantile_cont(minutes, 0.99) AS p99_duration
    FROM (SELECT {PICKUP_DATE} AS date, {DURATION} AS minutes FROM raw_trip_data)
    WHERE minutes IS NOT NULL GROUP BY date"""

PEAK_CONCURRENT_TRIPS = f"""
    WITH trips AS (SELECT * FROM raw_trip_data WHERE {DURATION} > 0 AND {DURATION} <= 1440),
    events AS (
        SELECT tpep_pickup_datetime AS instant, 1 AS change FROM trips
        UNION ALL SELECT tpep_dropoff_datetime, -1 FROM trips
        UNION ALL SELECT tpep_dropoff_datetime::DATE::TIMESTAMP, 0 FROM trips),
    levels AS (SELECT instant, (sum(change) OVER (ORDER BY instant))::BIGINT AS level FROM events)
    SELECT DISTINCT ON (date) instant::DATE AS date, level AS peak_trips, instant AS peak_at
    FROM levels WHERE level > 0 ORDER BY date, level DESC, instant"""

ZONE_MONTHLY_TRIPS = f"""
    WITH totals AS (
        SELECT trip_period, pu_location_id, count(*) AS num_trips, avg({DURATION}) AS avg_duration,
               sum(fare_amount) AS total_fares, sum(tip_amount) AS total_tips
        FROM raw_trip_data GROUP BY ALL),
    leaders AS (
        SELECT trip_period, pu_location_id, payment_type FROM raw_trip_data GROUP BY 1, 2, 3
        QUALIFY count(*) = max(count(*)) OVER (PARTITION BY trip_period, pu_location_id))
    SELECT t.trip_period, t.pu_location_id, borough, zone_name, num_trips, avg_duration, total_fares, total_tips,
           payment_type AS most_payment_type
    FROM totals t
    JOIN leaders l ON l.trip_period IS NOT DISTINCT FROM t.trip_period
                  AND l.pu_location_id IS NOT DISTINCT FROM t.pu_location_id
    LEFT JOIN taxi_zones ON location_id = t.pu_location_id"""

TOP_ROUTES_MONTHLY = """
    WITH routes AS (
        SELECT trip_period, pu_location_id, do_location_id, count(*) AS num_trips, sum(fare_amount) AS total_fares
        FROM raw_trip_data
        WHERE trip_period IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL)
    SELECT trip_period, pu_location_id, do_location_id, p.zone_name AS pu_zone, d.zone_name AS do_zone, num_trips,
           total_fares, (rank() OVER (PARTITION BY trip_period ORDER BY num_trips DESC))::INT AS route_rank
    FROM routes
    LEFT JOIN taxi_zones p ON p.location_id = pu_location_id
    LEFT JOIN taxi_zones d ON d.location_id = do_location_id
    QUALIFY route_rank <= 10"""

AIRPORT_TRAFFIC = """
    WITH airports AS (SELECT location_id FROM taxi_zones WHERE service_zone = 'airport'),
    trips AS (
        SELECT *, pu_location_id IN (FROM airports) AS leaves, do_location_id IN (FROM airports) AS arrives
        FROM raw_trip_data)
    SELECT trip_period,
           CASE WHEN leaves AND arrives THEN 'between' WHEN leaves THEN 'from' WHEN arrives THEN 'to'
                ELSE 'none' END AS direction,
           count(*) AS num_trips, count(*) FILTER (airport_fee > 0) AS fee_trips,
           sum(airport_fee) AS total_airport_fee, avg(fare_amount) AS avg_fares
    FROM trips GROUP BY ALL"""

ZONE_HOURLY_FLOW = """
    WITH events AS (
        SELECT pu_location_id AS location_id, tpep_pickup_datetime AS instant, 'pickup' AS kind FROM raw_trip_data
        UNION ALL SELECT do_location_id, tpep_dropoff_datetime, 'dropoff' FROM raw_trip_data),
    hourly AS (
        SELECT location_id, date_trunc('hour', instant) AS hour_start, count(*) FILTER (kind = 'pickup') AS pickups,
               count(*) FILTER (kind = 'dropoff') AS dropoffs
        FROM events WHERE location_id IS NOT NULL AND instant IS NOT NULL GROUP BY ALL)
    SELECT *, (sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
              AS running_net
    FROM hourly"""

APPROX_HEAVY_ROUTES = """
    SELECT pulocationid, dolocationid, count(*) AS approx_trips
    FROM source_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2
    QUALIFY 500 * count(*) >= sum(count(*)) OVER ()"""
