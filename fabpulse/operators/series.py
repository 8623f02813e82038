"""Per-device temperature time series: gap filling, smoothing, trends and change points."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div, is_finite
from fabpulse.functions.times import (
    DAY,
    HOUR,
    KPI_WINDOW,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import (
    as_join_key,
    so_far,
    with_lookback,
    with_running_totals,
)

# Each block covers 720 windows of 30 seconds.
POINT_BLOCK_DURATION = 6 * HOUR

# Splits whose gains are within this relative tolerance are tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-12


def stable_mean(column: str) -> Column:
    """Return the group mean, or the exact value if all values are equal."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.avg(column)
    )


def build_temperature_series(kpis: DataFrame) -> DataFrame:
    """Return one finite ``temperature_c`` per device and window, averaging rerun duplicates."""
    return (
        filter_not_null(kpis, "device_id")
        .filter(is_finite("avg_temperature_c"))
        .groupBy("device_id", "window_start")
        .agg(stable_mean("avg_temperature_c").alias("temperature_c"))
    )


def fill_gaps(
    points: DataFrame, step: timedelta = KPI_WINDOW, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Interpolate a ``filled`` point every ``step`` between points at most ``max_gap`` apart."""
    block_window = Window.partitionBy("device_id", "block").orderBy("window_start")
    previous = F.lag(F.struct("window_start", "temperature_c")).over(block_window)
    gap = micros_between("previous.window_start", "window_start")
    n_missing = F.when(
        gap <= to_micros(max_gap), floor_div(gap - 1, to_micros(step))
    ).otherwise(0)
    # Step 0 is the original point; the other steps are the missing points before it.
    is_filled = F.col("step") > 0
    elapsed = F.col("step") * to_micros(step)
    start_value = F.col("previous.temperature_c")
    end_value = F.col("temperature_c")
    interpolated_ts = F.timestamp_micros(
        F.unix_micros("previous.window_start") + elapsed
    )
    interpolated_value = start_value + (end_value - start_value) * (elapsed / gap)
    return (
        with_lookback(points, "window_start", POINT_BLOCK_DURATION, max_gap)
        .withColumn("previous", previous)
        .filter(~F.col("lent"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_missing)))
        .select(
            "device_id",
            F.when(is_filled, interpolated_ts)
            .otherwise(F.col("window_start"))
            .alias("window_start"),
            F.when(is_filled, interpolated_value)
            .otherwise(end_value)
            .alias("temperature_c"),
            is_filled.alias("filled"),
        )
    )


def with_exponential_smoothing(points: DataFrame, weight: float = 0.2) -> DataFrame:
    """Add ``smoothed_c``, an exponential moving average with smoothing factor ``weight``.

    The recurrence is linear, so chunks of a series are smoothed in parallel starting from zero.
    The decayed final level of the previous chunk is then added to each result.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay_factor = 1 - weight
    steps_per_digit = -1 / math.log10(decay_factor)
    # Powers of decay_factor stay above 1e-100 within a chunk and underflow to 0 past the lookback.
    chunk_length = math.ceil(100 * steps_per_digit)
    lookback_points = math.ceil(324 * steps_per_digit) + 2 * chunk_length

    value = F.col("temperature_c")
    chunk_keys = ["device_id", "block", "chunk"]
    position = F.row_number().over(
        Window.partitionBy("device_id", "block").orderBy("window_start")
    )
    chunk_window = so_far(Window.partitionBy(*chunk_keys).orderBy("window_start"))
    decay = F.col("decay")
    steps = F.col("index") % chunk_length + 1
    # Cumulative effect of the chunk's points, up to the current row, on its initial level.
    effect = F.struct(
        steps.alias("steps"),
        decay,
        (
            F.sum(weight * value * (1e-100 / decay)).over(chunk_window)
            * (decay / 1e-100)
        ).alias("gain"),
        F.first(value).over(chunk_window).alias("first"),
        F.min(value).over(chunk_window).alias("low"),
        F.max(value).over(chunk_window).alias("high"),
    )
    chunked = (
        points.withColumn(
            "block", as_join_key(period_index("window_start", POINT_BLOCK_DURATION))
        )
        .withColumn("index", position - 1)
        .withColumn("chunk", floor_div(F.col("index"), chunk_length))
        .withColumn("decay", F.pow(decay_factor, steps))
        .withColumn("effect", effect)
    )

    cumulative_window = so_far(
        Window.partitionBy("device_id").orderBy("block", "chunk")
    )
    lookback_window = (
        Window.partitionBy("device_id")
        .orderBy("n_points")
        .rangeBetween(-lookback_points, -1)
    )
    initial_level = F.coalesce(F.get("earlier", 0)["first"], "whole.first")
    levels = (
        chunked.groupBy(*chunk_keys)
        .agg(F.max("effect").alias("whole"))
        .withColumn("n_points", F.sum("whole.steps").over(cumulative_window))
        .withColumn("earlier", F.collect_list("whole").over(lookback_window))
        .select(
            *chunk_keys,
            F.aggregate("earlier", initial_level, _advance_smoothed_level).alias(
                "level"
            ),
        )
    )
    smoothed = _advance_smoothed_level(F.col("level"), F.col("effect"))
    return chunked.join(levels, chunk_keys).select(
        *points.columns, smoothed.alias("smoothed_c")
    )


def _advance_smoothed_level(level: Column, effect: Column) -> Column:
    """Apply ``effect`` to ``level``, clamping to the input range to limit rounding error."""
    next_level = level * effect["decay"] + effect["gain"]
    lower_bound = F.least(level, effect["low"])
    upper_bound = F.greatest(level, effect["high"])
    return F.least(F.greatest(next_level, lower_bound), upper_bound)


def fit_linear_trends(
    points: DataFrame,
    horizon: timedelta = 7 * DAY,
    min_points: int = 10,
    min_span: timedelta = DAY,
) -> DataFrame:
    """Return each device's least-squares slope, latest fitted value and forecast at ``horizon``."""
    time = F.unix_micros("window_start")
    value = F.col("temperature_c")
    is_constant = F.min(value) == F.max(value)
    slope = F.col("slope")
    level = F.col("mean") + slope * (F.col("last") - F.col("middle"))
    return (
        points.groupBy("device_id")
        .agg(
            F.count("*").alias("n_points"),
            F.when(is_constant, 0.0)
            .otherwise(F.regr_slope(value, time))
            .alias("slope"),
            stable_mean("temperature_c").alias("mean"),
            F.avg(time.cast("decimal(20)")).cast("double").alias("middle"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
        )
        .filter(F.col("n_points") >= min_points)
        .filter(F.col("last") - F.col("first") >= to_micros(min_span))
        .select(
            "device_id",
            "n_points",
            (slope * to_micros(DAY)).alias("slope_per_day"),
            level.alias("level_c"),
            (level + slope * to_micros(horizon)).alias("week_ahead_c"),
        )
    )


def detect_change_points(points: DataFrame, min_segment_size: int = 10) -> DataFrame:
    """Find the split of each series into two constant segments that minimizes squared error.

    Running sums give the gain of every split at once. Values are mean-centered to keep the sums
    small. Ties are broken by choosing the earliest split.
    """
    device_means = LookupTable.of(
        points.groupBy("device_id")
        .agg(
            stable_mean("temperature_c").alias("centre"), F.count("*").alias("n_points")
        )
        .filter(F.col("n_points") >= 2 * min_segment_size)
    )
    centered = device_means.join(points, ["device_id"]).withColumns(
        {"excess": F.col("temperature_c") - F.col("centre"), "one": F.lit(1)}
    )
    block = period_index("window_start", POINT_BLOCK_DURATION)
    running_totals = with_running_totals(
        centered, ["device_id"], "window_start", block, ["excess", "one"]
    )

    n_before = F.col("running_one") - 1
    sum_before = F.col("running_excess") - F.col("excess")
    n_after = F.col("n_points") - n_before
    mean_before = sum_before / n_before
    mean_after = (F.col("total_excess") - sum_before) / n_after
    splits = running_totals.filter(
        F.least(n_before, n_after) >= min_segment_size
    ).select(
        "device_id",
        "n_points",
        block.alias("block"),
        (F.pow(mean_after - mean_before, 2) * n_before * n_after).alias("gain"),
        F.struct(
            F.col("window_start").alias("change_at"),
            (F.col("centre") + mean_before).alias("mean_before_c"),
            (F.col("centre") + mean_after).alias("mean_after_c"),
        ).alias("split"),
    )
    return (
        _select_best_splits(
            _select_best_splits(splits, "device_id", "block"), "device_id"
        )
        .groupBy("device_id", "n_points")
        .agg(F.min("split").alias("split"))
        .select("device_id", "n_points", "split.*")
    )


def _select_best_splits(splits: DataFrame, *keys: str) -> DataFrame:
    with_best_gain = splits.withColumn(
        "best", F.max("gain").over(Window.partitionBy(*keys))
    )
    return with_best_gain.filter(F.col("gain") >= F.col("best") * (1 - _TIE_TOLERANCE))
