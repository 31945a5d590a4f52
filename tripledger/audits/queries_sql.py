"""DuckDB reference SQL defining the expected result of each audit query."""

from tripledger.schemas import (
    CHARGES,
    FILE_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SOURCE_SCHEMA,
)
from tripledger.sql_parts import (
    BACKFILLED_TRIPS,
    CALENDAR,
    DURATION,
    INTERVAL_START,
    LATE_ROWS,
    LOAD_MONTH,
    LOADABLE,
    PICKUP_DATE,
    REQUESTS,
    build_conformed_subquery,
    number,
    same,
    summary,
)


def _interval_count_sql(relation: str, predicate: str = "true") -> str:
    return f"(SELECT count(*) FROM {relation} WHERE {predicate} AND {INTERVAL_START} = c.interval_start)"


def _column_profile_sql(name: str) -> str:
    data_type = SOURCE_SCHEMA[name].dataType.simpleString()
    return f"""
        SELECT file_month, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
               count({number(name) if data_type == "double" else name}) AS filled_count
        FROM source_trips GROUP BY file_month"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, FILE_COLUMNS))

UNLOADED_ROWS_AUDIT = f"""
    SELECT file_month,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
                WHEN tpep_pickup_datetime < TIMESTAMP '2021-01-01 23:00:00' THEN 'before_schedule'
                WHEN tpep_pickup_datetime >= TIMESTAMP '2022-01-01 23:00:00' THEN 'after_schedule'
                WHEN file_month = {LOAD_MONTH} THEN 'loadable'
                WHEN file_month = strftime(tpep_pickup_datetime, '%Y-%m') THEN 'boundary_gap'
                ELSE 'wrong_file' END AS fate,
           count(*) AS row_count, sum({number("fare_amount")}) AS total_fares
    FROM source_trips GROUP BY ALL"""

_WITHOUT_NAN = ", ".join(
    f"{number(field.name)} AS {field.name}"
    for field in SOURCE_SCHEMA
    if field.dataType.simpleString() == "double"
)
_SOURCE_WITHOUT_NAN = f"(SELECT * REPLACE ({_WITHOUT_NAN}) FROM source_trips)"

FARE_ROUNDING_EFFECT = f"""
    WITH exact AS (SELECT DISTINCT * FROM {_SOURCE_WITHOUT_NAN} WHERE {LOADABLE}),
    rounded AS (SELECT DISTINCT * REPLACE (round(fare_amount) AS fare_amount) FROM exact)
    SELECT file_month, count(*) AS exact_rows, count(*) FILTER (fare_amount <> floor(fare_amount)) AS changed_rows,
           (SELECT count(*) FROM rounded r WHERE r.file_month = e.file_month) AS rounded_rows,
           sum(fare_amount) AS exact_fares,
           (SELECT sum(fare_amount) FROM rounded r WHERE r.file_month = e.file_month) AS rounded_fares
    FROM exact e GROUP BY file_month"""


def _cents_sql(name: str) -> str:
    return f"CASE WHEN isfinite({name}) THEN round({number(name)} * 100)::BIGINT END"


CHARGE_RECONCILIATION = f"""
    SELECT file_month, vendorid, count(*) AS row_count, count(gap) AS checked_rows,
           count(*) FILTER (gap <> 0) AS mismatch_rows, coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
    FROM (SELECT *, {_cents_sql("total_amount")} - {" - ".join(f"coalesce({_cents_sql(c)}, 0)" for c in CHARGES)} AS gap
          FROM source_trips)
    GROUP BY ALL"""

MONTHLY_FILE_DRIFT = f"""
    WITH codes AS (
        SELECT file_month, column_name, code
        FROM (SELECT file_month, vendorid::TEXT AS vendorid, (passenger_count + 0.5)::TEXT AS passenger_count,
                     (ratecodeid + 0.5)::TEXT AS ratecodeid, store_and_fwd_flag,
                     pulocationid::TEXT AS pulocationid, payment_type::TEXT AS payment_type
              FROM {_SOURCE_WITHOUT_NAN})
        UNPIVOT INCLUDE NULLS (code FOR column_name IN (
            vendorid, passenger_count, ratecodeid, store_and_fwd_flag, pulocationid, payment_type))),
    months AS (SELECT printf('2021-%02d', n) AS later, printf('2021-%02d', n - 1) AS earlier FROM range(2, 13) t(n)),
    counts AS (
        SELECT later, column_name, code, count(*) FILTER (file_month = later) AS n,
               count(*) FILTER (file_month = earlier) AS m
        FROM codes JOIN months ON file_month IN (later, earlier) GROUP BY ALL),
    shares AS (
        SELECT *, sum(n) OVER w AS all_n, sum(m) OVER w AS all_m
        FROM counts WINDOW w AS (PARTITION BY later, column_name))
    SELECT later AS file_month, column_name, sum(abs(n / all_n - m / all_m)) / 2 AS drift,
           count(*) FILTER (m = 0) AS new_values
    FROM shares WHERE all_n > 0 AND all_m > 0 GROUP BY ALL"""

INTERVAL_GUARD = f"""
    SELECT interval_start, interval_start + INTERVAL 24 HOUR AS interval_end,
           strftime(interval_start, '%Y-%m') AS file_month, present_rows,
           if(present_rows = 0, 'load', 'skip') AS decision
    FROM (SELECT *, {_interval_count_sql("raw_trip_data")} AS present_rows FROM {CALENDAR} c)"""

INTERVAL_ASSIGN = f"""
    SELECT {INTERVAL_START} AS interval_start, {PICKUP_DATE} AS date, {LOAD_MONTH} AS trip_period,
           count(*) AS num_trips
    FROM source_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

RUN_REQUEST_GUARD = f"""
    SELECT *, CASE WHEN present_rows = 0 THEN 'load' WHEN present_rows > 0 THEN 'skip' ELSE 'invalid' END AS decision
    FROM (SELECT *, CASE WHEN file_month IS NOT NULL AND interval_start IS NOT NULL AND interval_end IS NOT NULL
                    THEN (SELECT count(*) FROM raw_trip_data
                          WHERE tpep_pickup_datetime >= interval_start AND tpep_pickup_datetime < interval_end)
                    END AS present_rows
          FROM {REQUESTS})"""

LOAD_REPORT = f"""
    SELECT *, if(present_rows = 0, distinct_rows, 0) AS inserted_rows
    FROM (SELECT interval_start, {_interval_count_sql("source_trips")} AS source_rows,
                 {_interval_count_sql("source_trips", LOADABLE)} AS staged_rows,
                 {_interval_count_sql(BACKFILLED_TRIPS)} AS distinct_rows,
                 {_interval_count_sql("raw_trip_data")} AS present_rows
          FROM {CALENDAR} c)"""

LOAD_GAPS = f"""
    SELECT min(interval_start) AS gap_start, max(interval_start) + INTERVAL 24 HOUR AS gap_end,
           count(*)::INT AS num_intervals, sum(waiting)::BIGINT AS waiting_rows
    FROM (SELECT *, sum(present) OVER (ORDER BY interval_start) AS loaded_so_far
          FROM (SELECT interval_start, {_interval_count_sql("raw_trip_data")} AS present,
                       {_interval_count_sql("source_trips", LOADABLE)} AS waiting
                FROM {CALENDAR} c))
    WHERE present = 0 GROUP BY loaded_so_far"""

INTERVAL_VOLUME_ALERTS = f"""
    WITH sizes AS (
        SELECT {INTERVAL_START} AS interval_start, count(*) AS row_count
        FROM raw_trip_data WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
    rated AS (
        SELECT a.interval_start, a.row_count, if(count(b.row_count) >= 2, median(b.row_count), NULL) AS baseline
        FROM sizes a LEFT JOIN sizes b ON date_diff('day', b.interval_start, a.interval_start) IN (7, 14, 21, 28)
        GROUP BY a.interval_start, a.row_count)
    SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 2 THEN 'low'
                   WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS status
    FROM rated"""

_MISSING = f"(FROM {BACKFILLED_TRIPS} EXCEPT FROM raw_trip_data)"
_UNEXPECTED = f"(FROM raw_trip_data EXCEPT FROM {BACKFILLED_TRIPS})"
_DUPLICATES = "(FROM raw_trip_data EXCEPT ALL SELECT DISTINCT * FROM raw_trip_data)"
RECONCILE_SOURCE_RAW = f"""
    SELECT interval_start, {_interval_count_sql(BACKFILLED_TRIPS)} AS expected_rows,
           {_interval_count_sql("raw_trip_data")} AS raw_rows, {_interval_count_sql(_MISSING)} AS missing_rows,
           {_interval_count_sql(_UNEXPECTED)} AS unexpected_rows, {_interval_count_sql(_DUPLICATES)} AS repeated_rows
    FROM {CALENDAR} c"""

LATE_ROWS_REFUSED = f"""
    WITH fates AS (
        SELECT file_month, delivered_at, 'unloadable' AS fate FROM resent_trips WHERE {LOADABLE} IS NOT TRUE
        UNION ALL
        SELECT trip_period, delivered_at,
               CASE WHEN EXISTS (SELECT 1 FROM raw_trip_data b WHERE {same("a", "b")}) THEN 'known'
                    WHEN {INTERVAL_START} IN (SELECT {INTERVAL_START} FROM raw_trip_data) THEN 'refused'
                    ELSE 'open' END
        FROM {build_conformed_subquery("resent_trips", LOADABLE, also="delivered_at")} a)
    SELECT file_month, delivered_at, count(*) FILTER (fate = 'unloadable') AS unloadable_rows,
           count(*) FILTER (fate = 'known') AS known_rows, count(*) FILTER (fate = 'refused') AS refused_rows,
           count(*) FILTER (fate = 'open') AS open_rows
    FROM fates GROUP BY ALL"""


def _daily_totals_sql(relation: str) -> str:
    return f"""(
        SELECT date, max(num_trips)::BIGINT AS trips, max(total_fares) AS fares,
               list(most_payment_type ORDER BY most_payment_type) AS leaders
        FROM ({summary(relation, PICKUP_DATE)}) GROUP BY date)"""


DAILY_SUMMARY_CHANGES = f"""
    SELECT date, coalesce(b.trips, 0) AS trips_before, a.trips AS trips_after, b.fares AS fares_before,
           a.fares AS fares_after, a.leaders IS DISTINCT FROM b.leaders AS modal_changed
    FROM {_daily_totals_sql(f"(FROM raw_trip_data UNION ALL FROM {LATE_ROWS})")} a
    LEFT JOIN {_daily_totals_sql("raw_trip_data")} b USING (date)
    WHERE date IN (SELECT {PICKUP_DATE} FROM {LATE_ROWS})"""

_TRIP_KEY = """(vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
                total_amount < 0 IS TRUE)::TEXT"""
_DELIVERED = build_conformed_subquery("resent_trips", LOADABLE, also="delivered_at")

DELIVERY_COMPLETENESS = f"""
    WITH firsts AS (
        SELECT DISTINCT ON ({_TRIP_KEY}) trip_period, delivered_at
        FROM (FROM {build_conformed_subquery("source_trips", LOADABLE)} UNION ALL BY NAME FROM {_DELIVERED})
        ORDER BY delivered_at NULLS FIRST)
    SELECT trip_period, delivered_at, count(*) AS new_trips,
           (sum(count(*)) OVER (PARTITION BY trip_period ORDER BY delivered_at NULLS FIRST))::BIGINT AS known_trips,
           known_trips / sum(count(*)) OVER (PARTITION BY trip_period) AS known_share
    FROM firsts GROUP BY trip_period, delivered_at"""


def _column_changes_sql(name: str) -> str:
    is_numeric = RAW_SCHEMA[name].dataType.simpleString() in ("int", "double")
    delta_sql = (
        f"coalesce(b.{name}, 0)::DOUBLE - coalesce(a.{name}, 0)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    return f"""
        SELECT b.trip_period, '{name}' AS column_name, count(*) AS changed_trips, sum({delta_sql}) AS net_change
        FROM stored a JOIN delivered b USING (trip) WHERE a.{name} IS DISTINCT FROM b.{name} GROUP BY 1"""


CORRECTED_COLUMNS = f"""
    WITH stored AS (
        FROM (SELECT DISTINCT *, {_TRIP_KEY} AS trip FROM raw_trip_data)
        QUALIFY count(*) OVER (PARTITION BY trip) = 1),
    delivered AS (
        FROM (SELECT DISTINCT *, {_TRIP_KEY} AS trip FROM {_DELIVERED})
        QUALIFY count(*) OVER (PARTITION BY trip ORDER BY delivered_at DESC) = 1)
    {" UNION ALL ".join(map(_column_changes_sql, RAW_COLUMNS))}"""

SUMMARY_GRAIN_BRIDGE = f"""
    WITH trips AS (SELECT trip_period, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM raw_trip_data),
    daily AS ({summary("raw_trip_data", PICKUP_DATE)})
    SELECT month_key,
           (SELECT count(*) FROM trips WHERE trip_period = month_key) AS period_trips,
           (SELECT count(*) FROM trips WHERE pickup_month = month_key) AS calendar_trips,
           (SELECT count(*) FROM trips WHERE trip_period = month_key AND pickup_month = month_key) AS shared_trips,
           (SELECT coalesce(sum(num_trips), 0)::BIGINT FROM daily WHERE strftime(date, '%Y-%m') = month_key)
               AS daily_table_trips
    FROM (SELECT trip_period AS month_key FROM trips UNION SELECT pickup_month FROM trips)
    WHERE month_key IS NOT NULL"""

SUMMARY_BLIND_SPOTS = f"""
    SELECT trip_period, count(*) AS num_trips, num_trips - count({DURATION}) AS without_duration,
           num_trips - count(passenger_count) AS without_passenger, num_trips - count(fare_amount) AS without_fare,
           num_trips - count(tip_amount) AS without_tip,
           num_trips - count(improvement_surcharge + congestion_surcharge) AS without_surcharges,
           num_trips - count(airport_fee) AS without_airport_fee,
           coalesce(sum(improvement_surcharge) FILTER (congestion_surcharge IS NULL), 0)
           + coalesce(sum(congestion_surcharge) FILTER (improvement_surcharge IS NULL), 0) AS uncounted_surcharges
    FROM raw_trip_data GROUP BY trip_period"""

DUPLICATE_TRIP_GROUPS = f"""
    SELECT * EXCLUDE (exact_fare), count(*) AS copies, greatest(count(DISTINCT exact_fare), 1) AS fare_variants
    FROM {build_conformed_subquery("source_trips", also=number("fare_amount") + " AS exact_fare")}
    GROUP BY ALL HAVING count(*) > 1"""

_MATCH_COLUMNS = "vendorid, pulocationid, dolocationid, trip_distance, total_amount"
NEAR_DUPLICATE_CLUSTERS = f"""
    WITH trips AS (
        SELECT * FROM (SELECT {_MATCH_COLUMNS}, tpep_pickup_datetime AS pickup FROM {_SOURCE_WITHOUT_NAN})
        WHERE COLUMNS(*) IS NOT NULL),
    gaps AS (
        SELECT *, epoch_us(pickup) - lag(epoch_us(pickup)) OVER (PARTITION BY {_MATCH_COLUMNS} ORDER BY pickup) AS gap
        FROM trips),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 5000000) OVER (PARTITION BY {_MATCH_COLUMNS} ORDER BY pickup) AS chain FROM gaps)
    SELECT {_MATCH_COLUMNS}, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS row_count
    FROM numbered GROUP BY {_MATCH_COLUMNS}, chain HAVING min(pickup) < max(pickup)"""


def _candidate_key_sql(key_name: str, *columns: str) -> str:
    return f"""
        SELECT '{key_name}' AS candidate, count(*) AS key_values, count(*) FILTER (n > 1) AS repeated_values,
               count(*) FILTER (variants > 1) AS conflicting_values,
               coalesce(sum(n) FILTER ({" OR ".join(f"{c} IS NULL" for c in columns)}), 0)::BIGINT AS null_rows,
               repeated_values = 0 AND null_rows = 0 AS usable
        FROM (SELECT {", ".join(columns)}, count(*) AS n, count(DISTINCT r) AS variants
              FROM raw_trip_data r GROUP BY ALL)"""


_TIME_KEY_COLUMNS = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
CANDIDATE_KEY_AUDIT = " UNION ALL ".join(
    [
        _candidate_key_sql("pickup", "vendor_id", "tpep_pickup_datetime"),
        _candidate_key_sql("times", *_TIME_KEY_COLUMNS),
        _candidate_key_sql(
            "route", *_TIME_KEY_COLUMNS, "pu_location_id", "do_location_id"
        ),
        _candidate_key_sql("whole_row", *RAW_COLUMNS),
    ]
)
