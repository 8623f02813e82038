"""K-means clustering of devices into operating profiles."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.operators.anomalies import filter_finite_measures
from fabpulse.operators.series import stable_mean
from fabpulse.storage.workspace import materialize

FEATURES = ("mean_temperature_c", "mean_vibration_g")

# K-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = range(3)
# Number of k-means|| initialization steps. An extreme outlier uses up an entire step.
_DRAWING_STEPS = 5


def cluster_devices(
    events: DataFrame, n_clusters: int = 4, min_readings: int = 10
) -> DataFrame:
    """Assign each device a ``cluster`` based on its mean temperature and vibration."""
    devices = materialize(
        filter_finite_measures(events)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_readings"),
            stable_mean("temperature_c").alias("mean_temperature_c"),
            stable_mean("vibration_g").alias("mean_vibration_g"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("n_readings")
    )
    scaled_features = F.array(*_standardize_features(devices))
    if len(devices.select(scaled_features).distinct().take(2)) < 2:
        return devices.withColumn("cluster", F.lit(0))
    training_data = devices.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=n_clusters, initSteps=_DRAWING_STEPS, maxIter=50, predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(training_data) for seed in _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def _standardize_features(devices: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance; a constant feature becomes 0."""
    stats = devices.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and math.isfinite(stddev)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
