"""Tests for cluster quality, forecast accuracy on held-out windows, and future data leakage."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from fabpulse.operators import clustering, forecasts
from fabpulse.plans import sql
from fabpulse.plans.models import (
    device_clusters,
    temperature_forecast,
    vibration_alert_forecast,
)
from tests.builders import at, make_event, make_events_df, make_kpi, make_kpis_df
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows

parametrize_forecasts = pytest.mark.parametrize(
    "forecast", [forecasts.next_temperature, forecasts.next_vibration_alert]
)


def assert_good_clusters(devices):
    features = devices[list(clustering.FEATURES)]
    points = ((features - features.mean()) / features.std()).fillna(0)
    centroids = points.groupby(devices.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), devices.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points.to_numpy() ** 2).sum()


def compute_profiles(spark, points):
    rows = [make_event(f"d{n}", 0, *point) for n, point in enumerate(points)] * 10
    return clustering.cluster_devices(make_events_df(spark, rows)).toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cluster_quality_on_realistic_data(spark, data_root, scale):
    assert_good_clusters(device_clusters(spark, f"{data_root}/{scale}").toPandas())


def test_cluster_features_on_edge_case_tables(spark, odd_dir):
    query = f"""
        WITH {sql.READINGS_CTE}
        SELECT device_id, avg(temperature_c) AS mean_temperature_c,
            avg(vibration_g) AS mean_vibration_g
        FROM clean_readings WHERE device_id IS NOT NULL AND isfinite(temperature_c + vibration_g)
        GROUP BY device_id HAVING count(*) >= 10"""
    assert_matches_sql(device_clusters(spark, odd_dir).drop("cluster"), query, odd_dir)


def test_extreme_outlier_leaves_no_empty_clusters(spark):
    points = [(70.0, 0.1 + n / 1000) for n in range(24)] + [(70.0, 1e4)]
    assert_good_clusters(compute_profiles(spark, points))


def test_devices_with_identical_features_share_a_cluster(spark):
    devices = compute_profiles(spark, [(70.1, 0.1)] * 3 + [(80.3, 0.1)] * 3)
    assert devices.groupby("mean_temperature_c").cluster.nunique().tolist() == [1, 1]
    assert devices.cluster.nunique() == 2
    assert compute_profiles(spark, [(70.1, 0.1)]).cluster.tolist() == [0]


def test_temperature_forecast_beats_persistence_baseline(spark, data_root):
    scored = (
        temperature_forecast(spark, f"{data_root}/sf0.1")
        .drop("window_start")
        .toPandas()
    )
    errors = scored[["predicted_next_c", "temperature_c"]].sub(
        scored.actual_next_c, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert len(scored) >= 5000 and model_rmse <= 0.9 * baseline_rmse


def test_vibration_forecast_auc_and_calibration(spark, data_root):
    scored = (
        vibration_alert_forecast(spark, f"{data_root}/sf0.1")
        .drop("window_start")
        .toPandas()
    )
    n_pos = scored.label.sum()
    n_neg = (~scored.label).sum()
    u_statistic = (
        scored.probability.rank()[scored.label].sum() - n_pos * (n_pos + 1) / 2
    )
    assert min(n_pos, n_neg) >= 500 and u_statistic / (n_pos * n_neg) >= 0.78
    assert abs(scored.probability.mean() - scored.label.mean()) <= 0.02


def test_forecasts_score_exactly_the_holdout_set(spark, odd_dir):
    holdout_sql = """FROM points a JOIN points b
        ON a.device_id = b.device_id AND b.window_start = a.window_start + INTERVAL '30 seconds'
        WHERE a.window_start >= TIMESTAMP '2026-03-07'"""
    temperatures = temperature_forecast(spark, odd_dir)
    query = f"WITH {sql.POINTS_CTE} SELECT a.*, b.temperature_c AS actual_next_c {holdout_sql}"
    assert_matches_sql(temperatures.drop("predicted_next_c"), query, odd_dir)
    assert np.isfinite(collect_sorted_rows(temperatures, "predicted_next_c")).all()

    vibrations = vibration_alert_forecast(spark, odd_dir)
    query = f"""
        WITH {sql.KPIS_CTE}, points AS (
            SELECT device_id, window_start, max(max_vibration_g) AS peak FROM kpis
            WHERE isfinite(avg_temperature_c) AND isfinite(max_vibration_g) GROUP BY ALL
        )
        SELECT a.device_id, a.window_start, b.peak > 0.5 AS label {holdout_sql}"""
    assert_matches_sql(vibrations.drop("probability"), query, odd_dir)
    assert (
        pd.Series([p for (p,) in collect_sorted_rows(vibrations, "probability")])
        .between(0, 1)
        .all()
    )


def make_noisy_windows(seed, devices, windows):
    rng = Random(seed)
    return [
        make_kpi(d, 30 * n, rng.gauss(70, 3), rng.random())
        for d in devices
        for n in windows
    ]


@parametrize_forecasts
def test_predictions_do_not_depend_on_future_windows(spark, forecast):
    past = make_noisy_windows(0, "ab", range(-200, 10)) + make_noisy_windows(
        1, ["unseen"], range(10)
    )

    def collect_predictions(seed):
        future = make_noisy_windows(seed, ["a", "b", "unseen"], range(10, 40))
        scored = forecast(make_kpis_df(spark, past + future), cutoff=at(0))
        past_scored = scored.where(scored.window_start < at(300))
        return collect_sorted_rows(
            past_scored, "device_id", "window_start", scored.columns[-1]
        )

    predictions = collect_predictions(2)
    assert len(predictions) == 30
    assert_rows_equal(predictions, collect_predictions(3))


@parametrize_forecasts
@pytest.mark.parametrize("n_training", [0, 2, 4])
def test_forecasts_are_finite_with_minimal_training_data(spark, forecast, n_training):
    training = [
        make_kpi("a", -30 * n, 70.0 + n % 2, n % 2 * 0.9)
        for n in range(1, n_training + 1)
    ]
    extreme_kpis = [
        make_kpi("b", 0, 1e300, 1e300),
        make_kpi("b", 30, -1e300),
        make_kpi("b", 60),
    ]
    scored = forecast(make_kpis_df(spark, training + extreme_kpis), cutoff=at(0))
    predictions = collect_sorted_rows(scored, scored.columns[-1])
    assert len(predictions) == 2 and np.isfinite(predictions).all()
