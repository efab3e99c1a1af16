"""Test models against exact solutions or held-out baselines, and check for data leakage."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fareweather import datasets, learning
from fareweather.learning.trip_models import DURATION_MODEL
from fareweather.operators.trips import with_district
from fareweather.sources.inputs import read_zones
from tests.builders import make_archive_rows, to_datetime, document, trip
from tests.comparing import assert_same_rows, collect_sorted_column, collect_rows
from tests.odd_rows import EDGE_CASE_INPUTS


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df))


def load_card_trips(spark, data_dir) -> pd.DataFrame:
    trips = datasets.read_trips_with_weather(spark, data_dir)
    return to_pandas(
        trips.where("payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL")
    )


@pytest.mark.parametrize("data", ["city", "odd"])
def test_regression_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = load_card_trips(spark, data_dir).dropna(
        subset=["temperature", "wind_speed"]
    )
    design = np.c_[
        np.ones(len(trips)),
        trips[["distance_km", "temperature", "wind_speed"]],
        trips.weather_category == "Rainy",
        trips.weather_category == "Snowy",
    ]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, trips.tip_percentage)
    standard_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(trips) - 6)
    )
    fit = to_pandas(learning.weather_effect_regression(spark, data_dir))
    assert list(fit.num_trips) == [len(trips)] * 6
    np.testing.assert_allclose(fit.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(fit.standard_error, standard_errors, rtol=1e-8)


@pytest.mark.parametrize("conditions", [("Clear", "Rain"), ("Snow", "Rain")])
def test_regression_is_null_when_a_feature_is_constant_or_collinear(
    spark, inputs, conditions
):
    days = [to_datetime("2022-01-01") + timedelta(days=day) for day in range(20)]
    weather = [document(day, conditions[n % 2], n, n % 3) for n, day in enumerate(days)]
    data_dir = inputs(
        trips=[trip(day, km=1 + n % 7, tip_amount=n % 4) for n, day in enumerate(days)],
        archive=make_archive_rows(*weather),
    )
    fit = learning.weather_effect_regression(spark, data_dir)
    assert {row[1:] for row in fit.collect()} == {(None, None, 20)}


def test_duration_model_beats_linear_baseline_on_held_out_trips(spark, city, tmp_path):
    trips = to_pandas(datasets.read_valid_trips(spark, city))
    train = trips[trips.pickup_datetime < "2023-07-01"]
    baseline = np.polynomial.Polynomial.fit(
        train.distance_km, train.trip_duration_minutes, 1
    )
    scored = to_pandas(
        learning.trip_duration_model(spark, city, save_model=str(tmp_path / "model"))
    )
    assert len(scored) == len(trips) - len(train)
    mae = (scored.predicted_minutes - scored.trip_duration_minutes).abs().mean()
    assert (
        mae
        < 0.92
        * (baseline(scored.distance_km) - scored.trip_duration_minutes).abs().mean()
    )
    assert (
        DURATION_MODEL.load(spark, str(tmp_path / "model")).coefficients["log_km"] > 0
    )


def test_high_cardinality_zone_effects_are_fitted_and_persisted(spark, tmp_path):
    train_df = spark.range(5000).selectExpr(
        "nullif(id, 0) AS zone", "id % 7 AS label", "95 AS weight"
    )
    model_spec = replace(DURATION_MODEL, categorical=["zone"], numeric=[], fallback=3.0)
    scored = model_spec.fit(train_df, str(tmp_path / "model")).transform(train_df)
    for row in scored.collect():
        assert row.prediction == pytest.approx(0.95 * row.label + 0.05 * 3, abs=0.001)
    assert_same_rows(
        model_spec.load(spark, str(tmp_path / "model")).transform(train_df), scored
    )


def test_forecast_clips_bursts_only_when_enabled(spark, inputs):
    normal_trips = [
        trip(to_datetime("2023-06-01") + timedelta(hours=5 * step))
        for step in range(500)
    ]
    data_dir = inputs(trips=normal_trips + [trip("2023-09-04 08:00")] * 5000)
    unclipped, clipped = (
        sum(
            collect_sorted_column(
                learning.hourly_demand_forecast(spark, data_dir, **options),
                "predicted_trips",
            )
        )
        for options in ({}, {"clip_bursts": True})
    )
    assert unclipped > 4000 and clipped < 500


def test_tip_model_beats_base_rate_on_held_out_trips(spark, city):
    trips = load_card_trips(spark, city)
    train = trips[trips.pickup_datetime < "2023-07-01"]
    scored = to_pandas(learning.generous_tip_model(spark, city))
    assert len(scored) == len(trips) - len(train)
    assert scored.generous.equals(
        (scored.tip_amount / scored.fare_amount * 100).round(8) >= 12
    )

    def log_loss(probability):
        return -np.log(np.where(scored.generous, probability, 1 - probability)).mean()

    base_rate = (train.tip_percentage.round(8) >= 12).mean()
    assert log_loss(scored.probability) < 0.9 * log_loss(base_rate)


def test_forecast_beats_hour_of_week_average(spark, city):
    trips = to_pandas(
        with_district(datasets.read_valid_trips(spark, city), read_zones(spark, city))
    )
    trips["hour_start"] = trips.pickup_datetime.dt.floor("h")
    hours = pd.date_range(
        "2022-01-01", "2024-01-01", freq="h", inclusive="left", unit="us"
    )
    counts = pd.crosstab(trips.hour_start, trips.district).reindex(hours, fill_value=0)
    train = counts[:"2023-09-30"]
    holdout = counts["2023-10-01":]
    hour_of_week_avg = train.groupby([train.index.dayofweek, train.index.hour]).mean()
    baseline = hour_of_week_avg.loc[
        list(zip(holdout.index.dayofweek, holdout.index.hour, strict=True))
    ]

    scored = to_pandas(learning.hourly_demand_forecast(spark, city))
    scored = scored.pivot(index="hour_start", columns="district")
    assert np.array_equal(scored.actual_trips, holdout)
    assert np.square(scored.predicted_trips.values - holdout.values).mean() < (
        np.square(baseline.values - holdout.values).mean()
    )


def make_scoring_trips(**columns):
    """Build trips to score with a known, an unseen and a null pickup zone, and no matching weather."""
    return [
        trip("2023-11-06 08:00", pulocationid=zone, **columns)
        for zone in (1, 777, None)
    ]


@pytest.mark.parametrize(
    ("model", "outcome", "prediction", "limit"),
    [
        (learning.trip_duration_model, {"minutes": 200}, "predicted_minutes", 300),
        (learning.generous_tip_model, {"tip_amount": 0.0}, "probability", 1),
    ],
)
def test_predictions_are_in_range_and_have_no_target_leakage(
    spark, inputs, model, outcome, prediction, limit
):
    baseline, perturbed, untrained = (
        collect_sorted_column(
            model(spark, inputs(trips=trips, archive=EDGE_CASE_INPUTS["archive"])),
            prediction,
        )
        for trips in (
            EDGE_CASE_INPUTS["trips"] + make_scoring_trips(),
            EDGE_CASE_INPUTS["trips"] + make_scoring_trips(**outcome),
            make_scoring_trips(),
        )
    )
    assert perturbed == pytest.approx(baseline)
    assert all(0 < value < limit for value in baseline + untrained)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (learning.trip_duration_model, "predicted_minutes"),
        (learning.generous_tip_model, "probability"),
        (learning.hourly_demand_forecast, "predicted_trips"),
    ],
)
def test_models_can_train_on_a_single_trip(spark, inputs, model, prediction):
    values = collect_sorted_column(
        model(spark, inputs(trips=[trip(), *make_scoring_trips()])), prediction
    )
    assert values and all(0 <= value < 300 for value in values)


def test_forecast_ignores_future_trips_and_lists_only_known_districts(spark, inputs):
    history = [
        trip(to_datetime("2023-06-01") + timedelta(hours=5 * step))
        for step in range(500)
    ]
    baseline, with_future_trips = (
        learning.hourly_demand_forecast(spark, inputs(trips=trips)).drop("actual_trips")
        for trips in (history, history + make_scoring_trips() * 50)
    )
    assert_same_rows(with_future_trips, baseline)
    assert collect_sorted_column(with_future_trips, "district") == ["Harbour"] * 92 * 24


def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, city
):
    customers = to_pandas(learning.customer_clusters(spark, city))
    trips = to_pandas(
        datasets.read_valid_trips(spark, city).where("passenger_count > 0")
    )
    customer_key = ["passenger_count", "pickup_location_id"]
    trip_counts = trips.groupby(customer_key, dropna=False).tip_amount.count()
    assert sorted(customers.num_trips) == sorted(trip_counts[trip_counts >= 5])

    features = np.c_[
        customers.avg_spent, customers.tipped_share, np.log(customers.num_trips)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.6 * np.square(features).sum()


@pytest.mark.parametrize("fares", [(9, 9, 9), (9, 9, 40), (9, 9, 9, 10, 11, 400)])
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, inputs, fares):
    trips = [
        trip(pulocationid=zone, fare_amount=fare) for zone, fare in enumerate(fares)
    ] * 5
    segments = collect_sorted_column(
        learning.customer_clusters(spark, inputs(trips=trips)), "segment"
    )
    assert len(segments) == len(fares)
    assert len(set(segments)) == len(set(fares))


def test_flags_injected_anomalies_but_not_normal_trips(spark, inputs):
    noise = np.random.default_rng(7).uniform(0.93, 1.07, (400, 3))
    normal_trips = [
        trip(minutes=15 * a, km=5 * b, fare_amount=20 * c) for a, b, c in noise
    ]
    anomalies = {
        "overcharge": trip(minutes=15, km=5, fare_amount=45.0),
        "undercharge": trip(minutes=15, km=5, fare_amount=0.0),
        "meter_left_on": trip(minutes=200, km=5),
        "too_fast": trip(minutes=1, km=5),
        "detour": trip(minutes=60, km=40, fare_amount=90.0),
    }
    tagged_anomalies = [
        anomaly | {"tip_amount": 100.0 + n}
        for n, anomaly in enumerate(anomalies.values())
    ]
    null_route_trip = trip(km=70, pulocationid=None, dolocationid=None)
    scores = learning.trip_anomaly_scores(
        spark, inputs(trips=[*normal_trips, *tagged_anomalies, null_route_trip])
    )
    assert scores.where("anomaly_score >= 0").count() == 406
    flagged = scores.where("finding IS NOT NULL").orderBy("tip_amount").collect()
    assert [row.finding for row in flagged] == list(anomalies)


def test_anomaly_rate_is_low_on_city_dataset(spark, city):
    scores = to_pandas(learning.trip_anomaly_scores(spark, city))
    assert len(scores) == datasets.read_valid_trips(spark, city).count()
    assert 0 < scores.finding.notna().mean() < 0.03
    assert (scores.expected_fare - scores.fare_amount).abs().median() < 1
