"""DuckDB reference query for the fare regression, the only model with a unique solution."""

from tripledger.sql_parts import DURATION

# Solved as sequential simple regressions: distance is first partialled out of duration, and the final residuals
# give the RMSE.
FARE_REGRESSION = f"""
    WITH rides AS (
        SELECT trip_period, fare_amount AS fare, trip_distance AS miles, {DURATION} AS minutes
        FROM raw_trip_data
        WHERE trip_period IS NOT NULL AND rate_code_id = 1 AND fare BETWEEN 1 AND 500
          AND miles > 0 AND miles <= 100 AND minutes BETWEEN 1 AND 180),
    cleared AS (
        SELECT *, minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY trip_period) AS delay FROM rides
        QUALIFY min(miles) OVER (PARTITION BY trip_period) < max(miles) OVER (PARTITION BY trip_period)),
    timed AS (
        SELECT *, regr_slope(fare, delay) OVER (PARTITION BY trip_period) AS minute_price FROM cleared
        QUALIFY stddev_pop(delay) OVER (PARTITION BY trip_period) > 1e-6),
    priced AS (
        SELECT *, regr_slope(fare - minute_price * minutes, miles) OVER (PARTITION BY trip_period) AS mile_price
        FROM timed)
    SELECT trip_period, count(*) AS num_trips, avg(fare - mile_price * miles - minute_price * minutes) AS base_fare,
           avg(mile_price) AS per_mile, avg(minute_price) AS per_minute,
           stddev_pop(fare - mile_price * miles - minute_price * minutes) AS rmse
    FROM priced GROUP BY trip_period HAVING count(*) >= 30"""
