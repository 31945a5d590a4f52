"""Models outperform simple baselines on holdout trips, avoid target leakage, and handle edge-case rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.rows import create_df, raw_row, values
from tripledger.models import queries
from tripledger.models.anomalies import score_trips
from tripledger.models.forecast import forecast_pickups
from tripledger.models.predictions import predict_durations, predict_tips
from tripledger.models.tariff import fit_tariffs
from tripledger.models.zone_kinds import cluster_zones
from tripledger.schemas import PICKUP, RAW_COLUMNS
from tripledger.sources.datasets import read_raw_trips, source_trips, taxi_zones
from tripledger.sql_parts import DURATION, PICKUP_DATE

LATER_RIDES = f"""
    SELECT tpep_pickup_datetime, pu_location_id, do_location_id, trip_distance, {DURATION} AS minutes
    FROM raw_trip_data
    WHERE trip_distance > 0 AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180 AND {PICKUP_DATE} >= '2021-09-01'"""
LATER_CARD_TRIPS = f"""
    SELECT tpep_pickup_datetime, pu_location_id, trip_distance, (tip_amount > 0)::INT FROM raw_trip_data
    WHERE payment_type = 1 AND tip_amount IS NOT NULL AND {PICKUP_DATE} >= '2021-09-01'"""
DECEMBER_PICKUPS = f"""
    SELECT location_id, date, (SELECT count(*) FROM source_trips WHERE pulocationid = location_id
                               AND {PICKUP_DATE} = date)
    FROM (SELECT location_id, DATE '2021-12-01' + unnest(range(28))::INT AS date FROM taxi_zones)"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_fit_tariffs_recovers_coefficients_only_when_identifiable(spark):
    def make_trips(period, pairs):
        return [
            raw_row(
                minutes=minutes,
                trip_distance=miles,
                fare_amount=3 + 2.5 * miles + minutes / 2,
                trip_period=period,
            )
            for miles, minutes in pairs
        ]

    independent = [
        (miles, minutes) for miles in range(1, 7) for minutes in range(5, 10)
    ]
    collinear = [(n, 3 * n) for n in range(1, 31)]
    constant_distance = [(0.1, n) for n in range(1, 31)]
    trips = (
        make_trips("a", independent)
        + make_trips("few", independent[1:])
        + make_trips("b", collinear)
        + make_trips("c", constant_distance)
    )
    assert_same_rows(
        fit_tariffs(create_df(spark, trips)),
        [("a", 30, 3.0, 2.5, 0.5, 0.0)],
        tolerance=1e-6,
    )


def test_duration_model_outperforms_constant_speed_baseline(spark, large_data):
    train = run_sql(LATER_RIDES.replace(">= '2021", "< '2021"), large_data).to_pandas()
    holdout = to_pandas(queries.duration_prediction(spark, large_data))
    baseline = holdout.trip_distance * train.minutes.sum() / train.trip_distance.sum()
    errors = [
        (predicted - holdout.duration_minutes).abs().mean()
        for predicted in (holdout.predicted_minutes, baseline)
    ]
    assert errors[0] <= 0.7 * errors[1]


def test_predicts_duration_for_every_holdout_trip(spark, awkward_data):
    predictions = queries.duration_prediction(spark, awkward_data)
    assert_same_rows(
        predictions.drop("predicted_minutes"), run_sql(LATER_RIDES, awkward_data)
    )
    assert all(
        1 <= minutes <= 180 for minutes in values(predictions, "predicted_minutes")
    )


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, large_data):
    holdout = to_pandas(queries.tip_prediction(spark, large_data))
    tipped = holdout.is_receiving_tip == 1
    area_under_curve = (
        holdout.tip_probability.rank()[tipped].mean() - (tipped.sum() + 1) / 2
    ) / (~tipped).sum()
    assert area_under_curve >= 0.68
    assert holdout.tip_probability.mean() == pytest.approx(tipped.mean(), abs=0.04)


def test_predicts_tip_probability_for_every_holdout_card_trip(spark, awkward_data):
    predictions = queries.tip_prediction(spark, awkward_data)
    assert_same_rows(
        predictions.drop("tip_probability"), run_sql(LATER_CARD_TRIPS, awkward_data)
    )
    assert all(
        0 <= probability <= 1 for probability in values(predictions, "tip_probability")
    )


@pytest.mark.parametrize(
    "earlier",
    [[], [raw_row()], [raw_row(), raw_row(minutes=30, tip_amount=0.0)]],
    ids=len,
)
@pytest.mark.parametrize("predict", [predict_durations, predict_tips])
def test_no_target_leakage_with_little_or_no_training_data(spark, predict, earlier):
    unseen_features = {
        "pickup": "2021-10-03 04:00",
        "pu_location_id": 77,
        "do_location_id": None,
    }
    holdout = [
        raw_row(**unseen_features),
        raw_row(**unseen_features, minutes=99, tip_amount=0.0, total_amount=1.0),
    ]
    predictions = predict(create_df(spark, earlier + holdout), queries.TRAIN_BEFORE)
    first, second = values(predictions, predictions.columns[-1])
    assert 0 < first == second <= 180


def test_forecast_outperforms_historical_mean_baseline(spark, large_data):
    means_sql = f"""
        SELECT pulocationid, count(*) / 334 AS trips FROM source_trips
        WHERE {PICKUP_DATE} BETWEEN '2021-01-01' AND '2021-11-30' GROUP BY ALL"""
    forecast = to_pandas(queries.zone_demand_forecast(spark, large_data))
    baseline = forecast.location_id.map(
        run_sql(means_sql, large_data).to_pandas().set_index("pulocationid").trips
    ).fillna(0)
    errors = [
        ((predicted - forecast.actual_trips) ** 2).sum()
        for predicted in (forecast.forecast_trips, baseline)
    ]
    assert errors[0] <= 0.7 * errors[1]


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_forecast_covers_all_zones_and_depends_only_on_history(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast = queries.zone_demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast.drop("forecast_trips"), run_sql(DECEMBER_PICKUPS, data_dir)
    )
    assert all(0 <= trips < np.inf for trips in values(forecast, "forecast_trips"))
    history = source_trips(spark, data_dir).where(
        F.col(PICKUP).cast("date") < date(2021, 12, 1)
    )
    history_only_forecast = forecast_pickups(
        history,
        taxi_zones(spark, data_dir),
        *queries.FORECAST_HISTORY,
        queries.FORECAST_DAYS,
    )
    assert_same_rows(
        history_only_forecast.drop("actual_trips"), forecast.drop("actual_trips")
    )


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_zones_are_assigned_to_nearest_centroid_with_low_inertia(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_shares = ", ".join(
        f"avg((hour(tpep_pickup_datetime) = {hour})::INT)" for hour in range(24)
    )
    sql = f"""
        SELECT pu_location_id, count(*), {hourly_shares} FROM raw_trip_data
        WHERE tpep_pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1"""
    zone_counts, profiles = np.hsplit(
        run_sql(sql, data_dir).to_pandas().to_numpy(), [2]
    )
    zones = to_pandas(queries.zone_profile_clusters(spark, data_dir)).sort_values(
        "pu_location_id"
    )
    assert (
        zones[["pu_location_id", "num_trips"]].to_numpy().tolist()
        == zone_counts.tolist()
    )
    assert set(zones.cluster_id) == {0, 1, 2, 3}

    centroids = np.array(
        [
            profiles[zones.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert zones.squared_distance.tolist() == pytest.approx(
        distances[range(len(zones)), zones.cluster_id]
    )
    assert zones.squared_distance.tolist() == pytest.approx(distances.min(axis=1))
    assert (
        zones.squared_distance.sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips = [
        raw_row(f"2021-03-02 0{zone % 2}:00", pu_location_id=zone) for zone in range(6)
    ] * 20
    zones = cluster_zones(create_df(spark, trips))
    assert (values(zones, "cluster_id"), set(values(zones, "squared_distance"))) == (
        [0, 0, 0, 1, 1, 1],
        {0},
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    normal_trips = [
        raw_row(minutes=8 + n % 5, trip_distance=2 + n % 3 / 10, passenger_count=0)
        for n in range(60)
    ]
    anomalies = {
        "distance": raw_row(trip_distance=90.0),
        "duration": raw_row(minutes=900),
        "fare": raw_row(fare_amount=400.0, tip_amount=80.0, total_amount=483.8),
        "tip": raw_row(tip_amount=200.0, total_amount=213.8),
        "total": raw_row(total_amount=900.0),
    }
    tagged_anomalies = [
        row | {"passenger_count": n} for n, row in enumerate(anomalies.values(), 1)
    ]
    scores = score_trips(create_df(spark, [*normal_trips, *tagged_anomalies, {}]))
    assert_same_rows(
        scores.where("anomaly_score > 5").select("passenger_count", "main_reason"),
        enumerate(anomalies, 1),
    )


def test_stuck_meter_trips_score_above_95th_percentile(spark, large_data):
    trips = to_pandas(queries.trip_anomaly_scores(spark, large_data))
    is_stuck = (
        trips.tpep_dropoff_datetime - trips.tpep_pickup_datetime
    ).dt.total_seconds() > 20 * 3600
    assert is_stuck.any()
    assert trips.anomaly_score[is_stuck].min() > trips.anomaly_score.quantile(0.95)


def test_anomaly_scoring_preserves_rows_and_returns_finite_scores(
    spark, awkward_data, any_join
):
    scores = queries.trip_anomaly_scores(spark, awkward_data)
    assert_same_rows(scores.select(*RAW_COLUMNS), read_raw_trips(spark, awkward_data))
    assert all(0 <= score < np.inf for score in values(scores, "anomaly_score"))
