"""SQL fragments for the DuckDB reference queries that define each query's expected result.

The reference queries, in each package's ``queries_sql`` module, are deliberately simple and share no logic
with the Spark code. They expect the tables in a data directory to be registered as views.
"""

from tripledger.schemas import RAW_COLUMNS

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
PICKUP_DATE = "CAST(tpep_pickup_datetime AS DATE)"
DURATION = (
    "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60)"
)
INTERVAL_START = (
    "(CAST(tpep_pickup_datetime - INTERVAL 23 HOUR AS DATE) + INTERVAL 23 HOUR)"
)
LOAD_MONTH = "strftime(tpep_pickup_datetime - INTERVAL 23 HOUR, '%Y-%m')"
IN_SCHEDULE = "year(tpep_pickup_datetime - INTERVAL 23 HOUR) = 2021"
LOADABLE = f"({IN_SCHEDULE} AND file_month = {LOAD_MONTH})"
CALENDAR = "(SELECT TIMESTAMP '2021-01-01 23:00:00' + to_days(n::INT) AS interval_start FROM range(365) t(n))"


def number(column: str) -> str:
    """Build an expression that casts a column to DOUBLE and converts NaN to null.

    The check uses text because DuckDB evaluates ``isnan`` against Parquet statistics, which exclude NaN.
    """
    return f"(CASE WHEN {column}::TEXT NOT LIKE '%nan' THEN {column}::DOUBLE END)"


def _round_to_int(column: str) -> str:
    return f"CAST(round({number(column)}) AS INT)"


def build_conformed_subquery(
    table: str,
    predicate: str = "true",
    period: str = "file_month",
    fare: str | None = None,
    also: str = "",
) -> str:
    """Build a subquery that conforms matching source rows to the raw schema and appends the ``also`` columns."""
    amounts = ", ".join(
        f"{number(name)} AS {name}"
        for name in RAW_COLUMNS[RAW_COLUMNS.index("extra") :]
    )
    return f"""(
        SELECT {_round_to_int("vendorid")} AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
               {period} AS trip_period, {_round_to_int("passenger_count")} AS passenger_count,
               {number("trip_distance")} AS trip_distance, {_round_to_int("ratecodeid")} AS rate_code_id,
               store_and_fwd_flag, {_round_to_int("pulocationid")} AS pu_location_id,
               {_round_to_int("dolocationid")} AS do_location_id, {_round_to_int("payment_type")} AS payment_type,
               CAST({fare or _round_to_int("fare_amount")} AS DOUBLE) AS fare_amount, {amounts}, {also}
        FROM (SELECT * FROM {table} WHERE {predicate}) source)"""


def same(left: str, right: str, columns: tuple[str, ...] = RAW_COLUMNS) -> str:
    """Build a null-safe equality condition on ``columns`` between two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def summary(trips: str, group_key: str) -> str:
    """Build a query that aggregates a table or subquery of raw trips by ``group_key``."""
    return f"""
        WITH keyed AS (SELECT *, {group_key} AS summary_key, {DURATION} AS minutes FROM {trips}),
        payments AS (SELECT summary_key, payment_type, count(*) AS uses FROM keyed GROUP BY ALL),
        leaders AS (
            SELECT * FROM payments p
            WHERE NOT EXISTS (SELECT 1 FROM payments q WHERE q.summary_key = p.summary_key AND q.uses > p.uses))
        SELECT t.summary_key AS date, count(*)::INT AS num_trips,
               sum(minutes) AS total_duration, avg(minutes) AS avg_duration,
               sum(passenger_count)::INT AS total_passenger, avg(passenger_count) AS avg_passenger,
               sum(fare_amount) AS total_fares, avg(fare_amount) AS avg_fares,
               (count(*) FILTER (tip_amount > 0))::INT AS count_tips,
               sum(tip_amount) AS total_tips, avg(tip_amount) AS avg_tips,
               sum(improvement_surcharge + congestion_surcharge) AS total_surcharges,
               l.payment_type AS most_payment_type,
               (count(*) FILTER (airport_fee > 0))::INT AS count_to_airport,
               sum(airport_fee) AS total_airport_fee
        FROM keyed t LEFT JOIN leaders l ON l.summary_key = t.summary_key
        GROUP BY t.summary_key, l.payment_type"""


BACKFILLED_TRIPS = (
    f"(SELECT DISTINCT * FROM {build_conformed_subquery('source_trips', LOADABLE)})"
)

RAW_TRIPS_AFTER_CATCHUP = f"""(
    SELECT * FROM raw_trip_data
    UNION ALL
    SELECT * FROM {BACKFILLED_TRIPS}
    WHERE {INTERVAL_START} NOT IN (
        SELECT {INTERVAL_START} FROM raw_trip_data WHERE tpep_pickup_datetime IS NOT NULL))"""

LATE_ROWS = f"(SELECT * FROM {build_conformed_subquery('resent_trips', LOADABLE)} EXCEPT SELECT * FROM raw_trip_data)"


def _parse_timestamp_strict(column: str, fmt: str) -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} AND year({parsed}) > 0 THEN {parsed} END"


REQUESTS = f"""(
    SELECT run_id, strftime({_parse_timestamp_strict("execution_date", "%Y-%m-%d")}, '%Y-%m') AS file_month,
           {_parse_timestamp_strict("start_date", "%Y-%m-%d %H:%M:%S")} AS interval_start,
           {_parse_timestamp_strict("end_date", "%Y-%m-%d %H:%M:%S")} AS interval_end
    FROM load_runs)"""
