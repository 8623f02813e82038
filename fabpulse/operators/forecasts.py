"""Forecast each device's next KPI window with models trained on the windows before a cutoff.

Features come from the current window, the preceding ten minutes, and the device's baseline over
the training period. A training example's next window must also fall before the cutoff, which
prevents data leakage from the scoring period.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.numbers import is_finite
from fabpulse.functions.times import KPI_WINDOW, MINUTE, to_micros
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import with_lookback
from fabpulse.operators.series import POINT_BLOCK_DURATION, build_temperature_series
from fabpulse.storage.workspace import materialize

_RECENT = 10 * MINUTE
_RIDGE = 1e-4


def next_temperature(kpis: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the next mean temperature for each window from ``cutoff`` on that has a next window.

    A linear model learns how far the temperature reverts to the device's baseline, recent mean and
    previous value. Each delta is also included with tighter clipping, since spikes decay faster
    than ordinary drift.
    """
    temperature = F.col("temperature_c")
    points = build_temperature_series(kpis)
    baselines = _device_baselines(points, cutoff, F.avg(temperature).alias("usual"))
    window_features = {
        "recent": _recent_mean(temperature),
        "previous": _value_at_window_offset(temperature, -1),
    }
    deltas = [
        F.coalesce(name, temperature) - temperature
        for name in ("usual", "recent", "previous")
    ]
    examples = baselines.join(
        _build_examples(points, temperature, window_features), ["device_id"], "left"
    ).select(
        *points.columns,
        "next",
        _clip(F.col("next") - temperature, 200).alias("label"),
        F.array(*(_clip(delta, bound) for bound in (200, 3) for delta in deltas)).alias(
            "features"
        ),
    )
    scoring_df, predicted_delta = _fit_linear_predictor(examples, cutoff, "gaussian")
    return scoring_df.select(
        *points.columns,
        F.col("next").alias("actual_next_c"),
        (temperature + predicted_delta).alias("predicted_next_c"),
    )


def next_vibration_alert(
    kpis: DataFrame, cutoff: datetime, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Predict the probability that the next window exceeds the vibration limit, from ``cutoff`` on.

    Fits a logistic regression on the current vibration, the temperature above the device's
    baseline, and the device's exceedance rate in both the training period and recent windows.
    """
    vibration = F.col("vibration_g")
    temperature = F.col("temperature_c")
    exceeds_limit = (vibration > limits.vibration_g).cast("double")
    points = (
        filter_not_null(kpis, "device_id")
        .filter(is_finite("avg_temperature_c") & is_finite("max_vibration_g"))
        .groupBy("device_id", "window_start")
        .agg(
            F.avg("avg_temperature_c").alias("temperature_c"),
            F.max("max_vibration_g").alias("vibration_g"),
        )
    )
    baselines = _device_baselines(
        points,
        cutoff,
        F.avg(temperature).alias("usual"),
        F.sum(exceeds_limit).alias("n_above"),
        F.sum(1 - exceeds_limit).alias("n_below"),
    )
    # Smooth with prior odds of 2:18 for devices with little or no history.
    odds = (F.coalesce("n_above", F.lit(0)) + 2) / (
        F.coalesce("n_below", F.lit(0)) + 18
    )
    features = F.array(
        exceeds_limit,
        _clip(vibration, limits.vibration_g),
        _clip(F.greatest(temperature - F.col("usual"), F.lit(0)), 10),
        F.log(odds),
        F.col("recent"),
    )
    labeled_df = _build_examples(
        points, exceeds_limit, {"recent": _recent_mean(exceeds_limit)}
    )
    examples = baselines.join(labeled_df, ["device_id"], "left").select(
        "device_id",
        "window_start",
        F.col("next").alias("label"),
        features.alias("features"),
    )
    scoring_df, log_odds = _fit_linear_predictor(examples, cutoff, "binomial")
    return scoring_df.select(
        "device_id",
        "window_start",
        F.col("label").cast("boolean"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _clip(value: Column, bound: float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``, so the result is always finite."""
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound)).cast("double")


def _value_at_window_offset(value: Column, offset: int) -> Column:
    """Return ``value`` exactly ``offset`` windows later, or null if the device has no such window."""
    return F.max(value).over(_range_window(offset * KPI_WINDOW, offset * KPI_WINDOW))


def _recent_mean(value: Column) -> Column:
    return F.avg(value).over(_range_window(-_RECENT, timedelta()))


def _range_window(start: timedelta, end: timedelta) -> WindowSpec:
    window_spec = Window.partitionBy("device_id", "block").orderBy("time")
    return window_spec.rangeBetween(to_micros(start), to_micros(end))


def _device_baselines(
    points: DataFrame, cutoff: datetime, *agg_exprs: Column
) -> LookupTable:
    training_df = points.filter(F.col("window_start") < F.lit(cutoff))
    return LookupTable.of(training_df.groupBy("device_id").agg(*agg_exprs))


def _build_examples(
    points: DataFrame, target: Column, window_features: dict[str, Column]
) -> DataFrame:
    """Add ``window_features`` and the next window's ``target`` as ``next``; drop unlabeled points.

    Each example is computed in its next window's block, which holds both the label and the lookback.
    """
    next_target = _value_at_window_offset(F.when(~F.col("lent"), target), 1)
    return (
        with_lookback(
            points, "window_start", POINT_BLOCK_DURATION, _RECENT + KPI_WINDOW
        )
        .withColumn("time", F.unix_micros("window_start"))
        .withColumns({"next": next_target, **window_features})
        .filter(F.col("next").isNotNull())
    )


def _fit_linear_predictor(
    examples: DataFrame, cutoff: datetime, family: str
) -> tuple[DataFrame, Column]:
    """Fit a GLM on examples before ``cutoff``; return the scoring set and the linear predictor."""
    examples = materialize(examples)
    scoring_df = examples.filter(F.col("window_start") >= F.lit(cutoff))
    training_df = examples.filter(F.col("window_start") < F.lit(cutoff - KPI_WINDOW))
    n, min_label, max_label = training_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        # The labels are all equal or the training set is empty, so use a constant predictor.
        label = min_label or 0.0
        if family == "binomial":
            return scoring_df, F.lit(math.log((n * label + 1) / (n * (1 - label) + 1)))
        return scoring_df, F.lit(label)
    regression = GeneralizedLinearRegression(family=family, regParam=_RIDGE, tol=1e-3)
    model = regression.fit(
        training_df.select("label", array_to_vector("features").alias("features"))
    )
    terms = (
        F.col("features")[i] * w
        for i, w in enumerate(model.coefficients.toArray().tolist())
    )
    return scoring_df, sum(terms, F.lit(model.intercept))
