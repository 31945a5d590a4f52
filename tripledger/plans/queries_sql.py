"""DuckDB reference queries that define the expected output of the load jobs."""

from tripledger.sql_parts import (
    BACKFILLED_TRIPS,
    RAW_TRIPS_AFTER_CATCHUP,
    DURATION,
    IN_SCHEDULE,
    INTERVAL_START,
    LATE_ROWS,
    LOAD_MONTH,
    LOADABLE,
    PICKUP_DATE,
    RAW_COLUMNS_SQL,
    build_conformed_subquery,
    number,
    same,
    summary,
)

_IN_NEXT_INTERVAL = f"{INTERVAL_START} = TIMESTAMP '2021-10-15 23:00:00'"
_NEXT_INTERVAL = build_conformed_subquery(
    "source_trips", f"file_month = '2021-10' AND {_IN_NEXT_INTERVAL}"
)
_WITH_STAGED = (
    "(SELECT * FROM raw_trip_data UNION ALL SELECT DISTINCT * FROM staged_trips)"
)

STAGE_INTERVAL = (
    f"SELECT * REPLACE (fare_amount::INT AS fare_amount) FROM {_NEXT_INTERVAL}"
)

INTERVAL_RUN = summary(
    f"""(SELECT * FROM raw_trip_data
         UNION ALL
         SELECT DISTINCT * FROM {_NEXT_INTERVAL}
         WHERE NOT EXISTS (SELECT 1 FROM raw_trip_data WHERE {_IN_NEXT_INTERVAL}))""",
    PICKUP_DATE,
)

PROMOTE_STAGING = f"""
    SELECT * FROM raw_trip_data
    UNION ALL
    SELECT DISTINCT * FROM staged_trips
    WHERE NOT EXISTS (SELECT 1 FROM raw_trip_data WHERE {INTERVAL_START} = TIMESTAMP '2021-10-14 23:00:00')"""

DAILY_TRIPS = summary("raw_trip_data", PICKUP_DATE)
MONTHLY_TRIPS = summary("raw_trip_data", "trip_period")
INCREMENTAL_DAILY_TRIPS = summary(_WITH_STAGED, PICKUP_DATE)
INCREMENTAL_MONTHLY_TRIPS = summary(_WITH_STAGED, "trip_period")

BACKFILL_RAW_TRIPS = f"SELECT * FROM {BACKFILLED_TRIPS}"
BACKFILL_DAILY_TRIPS = summary(BACKFILLED_TRIPS, PICKUP_DATE)
BACKFILL_MONTHLY_TRIPS = summary(BACKFILLED_TRIPS, "trip_period")

_END_MONTH = f"strftime({INTERVAL_START} + INTERVAL 24 HOUR, '%Y-%m')"
BACKFILL_COMPLETE_BOUNDARY = "SELECT DISTINCT * FROM " + build_conformed_subquery(
    "source_trips",
    f"{IN_SCHEDULE} AND file_month IN ({LOAD_MONTH}, {_END_MONTH})",
    period=LOAD_MONTH,
    fare=number("fare_amount"),
)

CATCHUP_INSERT_ONCE = f"SELECT * FROM {RAW_TRIPS_AFTER_CATCHUP}"
DATABASE_LOAD = summary(RAW_TRIPS_AFTER_CATCHUP, PICKUP_DATE)

CONFORM_DRIFTED_FILES = f"""
    SELECT *, 'source' AS origin FROM {build_conformed_subquery("source_trips")}
    UNION ALL
    SELECT *, 'resent' AS origin FROM {build_conformed_subquery("resent_trips")}"""

LATE_ROWS_MERGE = f"SELECT * FROM raw_trip_data UNION ALL SELECT * FROM {LATE_ROWS}"

_TRIP_KEY = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)
_SAME_TRIP = f"{same('a', 'b', _TRIP_KEY)} AND (a.total_amount < 0 IS TRUE) = (b.total_amount < 0 IS TRUE)"
CORRECTIONS_UPSERT = f"""
    WITH resent AS {build_conformed_subquery("resent_trips", LOADABLE, also="delivered_at")}
    SELECT * FROM raw_trip_data a WHERE NOT EXISTS (SELECT 1 FROM resent b WHERE {_SAME_TRIP})
    UNION ALL
    SELECT DISTINCT {RAW_COLUMNS_SQL} FROM resent a
    WHERE NOT EXISTS (SELECT 1 FROM resent b WHERE {_SAME_TRIP} AND b.delivered_at > a.delivered_at)"""

RELOAD_PERIOD = f"""
    SELECT * FROM raw_trip_data WHERE trip_period IS DISTINCT FROM '2021-03'
    UNION ALL
    SELECT * FROM {BACKFILLED_TRIPS} WHERE trip_period = '2021-03'"""

REPAIR_MISLOADED_INTERVALS = f"""
    WITH other_versions AS (SELECT * FROM raw_trip_data EXCEPT SELECT * FROM {BACKFILLED_TRIPS})
    SELECT * FROM raw_trip_data WHERE ({IN_SCHEDULE}) IS NOT TRUE
    UNION ALL (
        SELECT * FROM raw_trip_data WHERE {IN_SCHEDULE}
        UNION
        SELECT * FROM {BACKFILLED_TRIPS} a
        WHERE {INTERVAL_START} IN (SELECT {INTERVAL_START} FROM raw_trip_data)
          AND NOT EXISTS (SELECT 1 FROM other_versions b WHERE {_SAME_TRIP}))"""

RESTORE_FARE_CENTS = f"""
    WITH origins AS (SELECT DISTINCT * FROM {build_conformed_subquery("source_trips", also=f"{number('fare_amount')} AS original")}),
    fares AS (SELECT {RAW_COLUMNS_SQL}, count(*) AS choices, min(original) AS original FROM origins GROUP BY ALL),
    rated AS (
        SELECT a.*, original,
               CASE WHEN choices IS NULL THEN 'unmatched' WHEN choices > 1 THEN 'ambiguous'
                    WHEN original IS NOT DISTINCT FROM a.fare_amount THEN 'exact' ELSE 'restored' END AS fare_status
        FROM raw_trip_data a LEFT JOIN fares b ON {same("a", "b")})
    SELECT * EXCLUDE (original) REPLACE (if(fare_status = 'restored', original, fare_amount) AS fare_amount)
    FROM rated"""

TRIP_VERSION_HISTORY = f"""
    WITH held AS (
        SELECT *, TIMESTAMP '-infinity' AS delivered_at FROM raw_trip_data
        UNION
        SELECT * FROM {build_conformed_subquery("resent_trips", LOADABLE, also="delivered_at")}),
    absences AS (
        SELECT a.* REPLACE (b.delivered_at AS delivered_at) FROM held a JOIN held b ON {_SAME_TRIP}
        EXCEPT
        SELECT * FROM held),
    ended AS (
        SELECT a.*, min(b.delivered_at) AS valid_to
        FROM held a LEFT JOIN absences b ON {same("a", "b")} AND b.delivered_at > a.delivered_at
        GROUP BY ALL)
    SELECT {RAW_COLUMNS_SQL}, nullif(min(delivered_at), TIMESTAMP '-infinity') AS valid_from, valid_to FROM ended GROUP BY ALL"""

ARCHIVE_OLD_INTERVALS = f"""
    WITH dates AS (
        SELECT {PICKUP_DATE} AS date, count(*) AS n, sum(fare_amount) AS fares FROM {RAW_TRIPS_AFTER_CATCHUP} GROUP BY ALL),
    archived AS (
        SELECT {PICKUP_DATE} AS date, count(*) AS moved FROM raw_trip_data
        WHERE tpep_pickup_datetime < TIMESTAMP '2021-06-30 23:00:00' GROUP BY ALL)
    SELECT date, coalesce(moved, 0) AS archived_rows, n - archived_rows AS live_rows, n::INT AS num_trips,
           fares AS total_fares
    FROM dates LEFT JOIN archived USING (date)"""


def _database_run(run_number: int, month: str, start: str, end: str) -> str:
    """Build the CTEs ``raw_N`` (the raw table after run N) and ``run_N`` (that run's report row)."""
    in_range = f"tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_pickup_datetime < TIMESTAMP '{end}'"
    staged = build_conformed_subquery(
        "source_trips", f"file_month = '{month}' AND {in_range}"
    )
    has_file = f"EXISTS (SELECT 1 FROM source_trips WHERE file_month = '{month}')"
    existing_count = f"(SELECT count(*) FROM raw_{run_number - 1} WHERE {in_range})"
    return f"""
        raw_{run_number} AS (SELECT * FROM raw_{run_number - 1} UNION ALL SELECT DISTINCT * FROM {staged} WHERE {existing_count} = 0),
        run_{run_number} AS (
            SELECT {run_number} AS run_number,
                   CASE WHEN NOT {has_file} THEN 'failed'
                        WHEN {existing_count} > 0 THEN 'skipped' ELSE 'loaded' END AS outcome,
                   if({has_file}, (SELECT count(*) FROM {staged}), NULL) AS staged_rows,
                   if({has_file}, {existing_count}, NULL) AS present_rows, count(*) AS raw_rows, sum(fare_amount) AS raw_fares
            FROM raw_{run_number})"""


DATABASE_INTERVAL_RUN = f"""
    WITH raw_0 AS (SELECT * FROM raw_trip_data),
    {_database_run(1, "2021-10", "2021-10-29 06:00:00", "2021-11-02 18:30:00")},
    {_database_run(2, "2021-11", "2021-10-30 00:00:00", "2021-11-04 00:00:00")},
    {_database_run(3, "2022-01", "2022-01-01 23:00:00", "2022-01-02 23:00:00")}
    SELECT * FROM run_1 UNION ALL SELECT * FROM run_2 UNION ALL SELECT * FROM run_3"""

COMPACT_RAW_TRIPS = f"""
    SELECT {INTERVAL_START} AS interval_start, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
    FROM (SELECT *, count(*) AS copies FROM raw_trip_data GROUP BY ALL)
    GROUP BY ALL"""

_WITH_REASONS = f"""(
    SELECT *, concat_ws(',',
        CASE WHEN ({DURATION} BETWEEN 0 AND 1440) IS NOT TRUE THEN 'bad_time' END,
        CASE WHEN ({number("trip_distance")} BETWEEN 0 AND 200) IS NOT TRUE THEN 'bad_distance' END,
        CASE WHEN ({number("fare_amount")} BETWEEN 0 AND 1000) IS NOT TRUE THEN 'bad_fare' END,
        CASE WHEN (pulocationid IN (SELECT location_id FROM taxi_zones)
                   AND dolocationid IN (SELECT location_id FROM taxi_zones)) IS NOT TRUE
             THEN 'unknown_zone' END) AS reasons
    FROM source_trips)"""
_ACCEPTED = build_conformed_subquery(_WITH_REASONS, f"reasons = '' AND {LOADABLE}")

VALIDATE_QUARANTINE = f"SELECT * FROM {_WITH_REASONS} WHERE reasons <> ''"
VALIDATED_DAILY_TRIPS = summary(f"(SELECT DISTINCT * FROM {_ACCEPTED})", PICKUP_DATE)
