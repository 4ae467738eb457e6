"""Tests for model holdout accuracy, model persistence and degenerate inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from farelake.models.anomalies import score_trips, trip_anomaly_scores
from farelake.models.duration import predict_durations, trip_duration_model
from farelake.models.forecast import forecast_week, zone_demand_forecast
from farelake.models.rates import fit_rates
from farelake.models.rhythms import (
    cluster_profiles,
    build_hourly_profiles,
    zone_profile_clusters,
)
from farelake.models.tips import generous_tip_model, predict_tips
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import NAN, at, make_clean_df, trip, write_tables

HOLDOUT_FILTER = "tpep_pickup_datetime >= '2023-03-01'"
EDGE_CASE_TRIPS = [
    trip(1, vendor=None, route=(None, None), miles=0),
    trip(2, vendor=77, route=(5000, -1), miles=-1e300, fare=1e300),
]


def test_duration_model_beats_median_baseline_and_scores_edge_cases_after_reload(
    spark, sample_dir, lake
):
    scored_df = trip_duration_model(spark, sample_dir, lake=lake)
    holdout_rows = fetch_sql_rows(
        sample_dir, f"SELECT trip_id, minutes FROM clean_trips WHERE {HOLDOUT_FILTER}"
    )
    assert_same_rows(scored_df.drop("predicted_minutes"), holdout_rows)
    ((baseline,),) = fetch_sql_rows(
        sample_dir,
        f"SELECT median(minutes) FROM clean_trips WHERE NOT {HOLDOUT_FILTER}",
    )
    _, actual, predicted = np.array(collect_rows(scored_df)).T
    assert np.median(abs(actual - predicted)) < 0.3 * np.median(abs(actual - baseline))

    saved_model = LinearRegressionModel.load(lake.model("trip_duration"))
    for row in predict_durations(
        make_clean_df(spark, EDGE_CASE_TRIPS), saved_model
    ).collect():
        assert 0 < row.predicted_minutes < 1440


def test_tip_model_meets_auc_threshold_without_target_leakage(spark, sample_dir, lake):
    scored_df = generous_tip_model(spark, sample_dir, lake=lake)
    holdout_sql = f"""SELECT trip_id, round(tip_percentage, 6) >= 20 FROM clean_trips
        WHERE {HOLDOUT_FILTER} AND payment_type = 1 AND tip_percentage IS NOT NULL"""
    assert_same_rows(
        scored_df.drop("probability"), fetch_sql_rows(sample_dir, holdout_sql)
    )
    _, labels, scores = np.array(collect_rows(scored_df)).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() > 0.7

    saved_model = LogisticRegressionModel.load(lake.model("generous_tip"))
    trips = [trip(7, tip=0), trip(8, tip=9) | {"total_amount": 19}, *EDGE_CASE_TRIPS]
    probabilities = [
        row.probability
        for row in predict_tips(make_clean_df(spark, trips), saved_model).collect()
    ]
    assert probabilities[0] == probabilities[1]
    assert all(0 <= probability <= 1 for probability in probabilities)


@pytest.mark.parametrize(
    ("model", "learned"), [(trip_duration_model, 10), (generous_tip_model, 0)]
)
def test_holdout_trips_are_excluded_from_training(spark, tmp_path, model, learned):
    train_trips = [trip(1, pickup="2023-02-28 23:59:59", seconds=600, tip=0)] * 3
    holdout_trips = [trip(2, pickup="2023-03-01 00:00", seconds=6000, tip=9)] * 30
    scored_df = model(spark, write_tables(tmp_path, trips=train_trips + holdout_trips))
    assert [row[-1] for row in scored_df.collect()] == pytest.approx([learned] * 30)


def test_fit_rates_recovers_coefficients_unless_features_are_collinear(spark):
    rng = random.Random(2)
    samples = [(rng.uniform(1, 9), rng.randint(10, 50)) for _ in range(30)]
    trips = [
        trip(vendor=1, miles=d, seconds=60 * m, fare=3 + 2.5 * d + 0.5 * m)
        for d, m in samples
    ]
    trips += [trip(vendor=2, miles=0.3 * m, seconds=60 * m, fare=d) for d, m in samples]
    trips += [trip(vendor=3, miles=1.1, seconds=60 * m, fare=d) for d, m in samples]
    trips += [trip(vendor=4, miles=d, seconds=60 * m) for d, m in samples[1:]]
    fits = {
        row[0]: row[3:] for row in collect_rows(fit_rates(make_clean_df(spark, trips)))
    }
    assert fits == {
        1: pytest.approx((3, 2.5, 0.5, 0), abs=1e-6),
        2: (None,) * 4,
        3: (None,) * 4,
    }


def test_forecast_is_no_worse_than_four_week_mean(spark, data_dir):
    pickup_hours_sql = (
        "SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) FROM clean_trips"
    )
    counts = Counter(fetch_sql_rows(data_dir, pickup_hours_sql))
    start = at("2023-03-25 00:00")
    zones = {zone for zone, hour in counts if zone is not None and hour < start}
    forecast_hours = [start + dt.timedelta(hours=offset) for offset in range(168)]
    rows = collect_rows(zone_demand_forecast(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (zone, hour, counts[zone, hour]) for zone in zones for hour in forecast_hours
    )
    forecast_sse = baseline_sse = 0
    for zone, hour, actual, forecast in rows:
        assert 0 <= forecast < float("inf")
        baseline = (
            sum(counts[zone, hour - dt.timedelta(weeks=lag)] for lag in (1, 2, 3, 4))
            / 4
        )
        forecast_sse += (forecast - actual) ** 2
        baseline_sse += (baseline - actual) ** 2
    assert forecast_sse <= 1.01 * baseline_sse


def test_forecast_does_not_use_data_from_forecast_week(spark):
    trips = [
        trip(pickup=f"2023-01-{day:02d} 10:00") for day in (3, 10, 17, 24, *[31] * 50)
    ]
    forecast_df = forecast_week(make_clean_df(spark, trips), dt.date(2023, 1, 28))
    expected = [(1, at("2023-01-31 10:00"), 50, 1, 1)]
    assert_same_rows(forecast_df.filter("forecast_pickups > 0"), expected)


def test_zones_are_assigned_to_nearest_centroid(spark, sample_dir):
    pickup_hours_sql = (
        "SELECT PULocationID, hour(tpep_pickup_datetime) FROM clean_trips"
    )
    counts = Counter(fetch_sql_rows(sample_dir, pickup_hours_sql))
    rows = collect_rows(zone_profile_clusters(spark, sample_dir))
    zones, trip_counts, labels, distances = map(np.array, zip(*rows, strict=True))
    pickups = np.array([[counts[zone, hour] for hour in range(24)] for zone in zones])
    profiles = pickups / trip_counts[:, None]
    assert profiles.sum(axis=1) == pytest.approx(1)

    centroid_distances = {
        label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assert len(centroid_distances) == 4
    for label, distance in centroid_distances.items():
        assert label == zones[labels == label].min()
        assert distances[labels == label] == pytest.approx(distance[labels == label])
        assert (distances <= distance + 1e-12).all()
    assert distances.sum() < 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("hours", [[8] * 6 + [9], [8] * 40 + [9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count(spark, hours):
    trips = [
        trip(route=(zone, 1), pickup=f"{hour:02d}:00")
        for zone, hour in enumerate(hours)
    ]
    clusters_df = cluster_profiles(
        build_hourly_profiles(make_clean_df(spark, trips), min_trips=1)
    )
    assert_same_rows(
        clusters_df,
        [(zone, 1, hours.index(hour), 0) for zone, hour in enumerate(hours)],
    )


def test_flags_injected_anomalies_and_few_real_trips(spark, sample_dir, lake):
    scores = trip_anomaly_scores(spark, sample_dir, lake).toArrow()
    assert [(scores.num_rows,)] == fetch_sql_rows(
        sample_dir, "SELECT count(*) FROM clean_trips"
    )
    assert np.isfinite(scores["anomaly_score"]).all()
    assert 0 < np.mean(scores["suspicious"]) < 0.04

    ((*route, miles, minutes, fare),) = fetch_sql_rows(
        sample_dir,
        """SELECT PULocationID, DOLocationID, median(trip_distance), median(minutes),
            median(fare_amount)
        FROM routed_trips WHERE trip_distance > 2 GROUP BY ALL ORDER BY count(*) DESC LIMIT 1""",
    )
    baseline = {
        "route": route,
        "miles": miles,
        "seconds": 60 * minutes,
        "fare": fare,
        "tip": NAN,
    }
    anomalies = {
        "fare": {"fare": 8 * fare},
        "tip": {"tip": 20 * fare},
        "duration": {"seconds": 72_000},
        "distance": {"miles": 6 * miles, "seconds": 300 * minutes, "fare": 5 * fare},
    }
    trips = [
        trip(**baseline),
        *(trip(**baseline | anomaly) for anomaly in anomalies.values()),
    ]
    norms_df = spark.read.parquet(lake.model("trip_norms"))
    normal_row, *anomalous_rows = score_trips(
        make_clean_df(spark, trips), norms_df
    ).collect()
    assert not normal_row.suspicious
    assert all(row.suspicious for row in anomalous_rows)
    assert [row.main_signal for row in anomalous_rows] == list(anomalies)
