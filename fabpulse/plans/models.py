"""Jobs that fit models on historical data: anomaly detection, device clustering and forecasting."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fabpulse.operators import anomalies, clustering, forecasts
from fabpulse.operators.events import filter_valid_events
from fabpulse.plans import sql
from fabpulse.schemas import MEASURE_COLUMNS, MESSAGE_ID_COLUMNS
from fabpulse.sources import tables

# Forecast models are trained on windows before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2026, 3, 7, tzinfo=UTC)


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag topic events whose temperature and vibration are jointly anomalous for their device.

    Each device's mean and covariance are fitted on historical readings only. An event is returned
    if its squared Mahalanobis distance exceeds the chi-squared threshold for p = 0.001.
    """
    models = anomalies.fit_joint_models(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )
    events = tables.read_topic_events(spark, data_dir, *MESSAGE_ID_COLUMNS)
    valid_events = filter_valid_events(events, "device_id").select(
        *MESSAGE_ID_COLUMNS, "device_id", "event_ts", *MEASURE_COLUMNS
    )
    return anomalies.joint_anomalies(valid_events, models)


JOINT_ANOMALY_SCORES_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, {sql.READINGS_CTE}, models AS (
    SELECT device_id, avg(temperature_c) AS mean_c, avg(vibration_g) AS mean_g,
        var_samp(temperature_c) AS var_c, var_samp(vibration_g) AS var_g,
        covar_samp(temperature_c, vibration_g) AS cov
    FROM clean_readings WHERE isfinite(temperature_c) AND isfinite(vibration_g) GROUP BY device_id
    HAVING count(*) >= 30 AND sqrt(least(var_c, var_g)) > 0.001
        AND abs(corr(temperature_c, vibration_g)) < 0.999
)
SELECT partition_id, msg_offset, device_id, event_ts, temperature_c, vibration_g,
    (var_g * (temperature_c - mean_c) ** 2 + var_c * (vibration_g - mean_g) ** 2
        - 2 * cov * (temperature_c - mean_c) * (vibration_g - mean_g))
        / (var_c * var_g - cov ** 2) AS score
FROM clean JOIN models USING (device_id)
WHERE isfinite(temperature_c) AND isfinite(vibration_g) AND score > 13.82
"""


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four operating profiles by mean temperature and vibration.

    Both means are standardized before running k-means. A device needs at least ten valid readings
    with both measures finite.
    """
    return clustering.cluster_devices(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual mean temperature for each device's next window.

    A linear model is trained on the windows before ``cutoff``. The output covers the later windows
    that have a next window, and each prediction uses only past data.
    """
    return forecasts.next_temperature(tables.curated_kpis(spark, data_dir), cutoff)


def vibration_alert_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether each device's next window exceeds the vibration threshold.

    A logistic model is trained on the windows before ``cutoff``. Returns the later windows that
    have a next window, each with the actual outcome and a ``probability`` based only on past data.
    """
    return forecasts.next_vibration_alert(tables.curated_kpis(spark, data_dir), cutoff)
