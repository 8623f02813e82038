"""Per-device baselines and anomaly detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div, is_finite
from fabpulse.functions.times import MINUTE, to_micros, period_index
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import (
    count_and_detect_skew,
    repeat_rows,
    repartition_for_sort,
    with_lookback,
)
from fabpulse.storage.workspace import materialize

# Values more than this many standard deviations from the mean are outliers.
Z_SCORE_THRESHOLD = 3.0
# Below this standard deviation a temperature is treated as constant and unusable as a baseline.
MIN_STDDEV_C = 0.01
# Squared Mahalanobis distance that bivariate normal readings exceed with probability 0.001.
JOINT_SCORE_THRESHOLD = 13.82

# Prevents floating-point error from flagging a value that is exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-10
# Number of consecutive blocks of a device that share a task. Only the last is shuffled twice.
_BLOCKS_PER_GROUP = 12


def _sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares.

    For numerical stability, the values should be offsets from a centre near the mean.
    """
    variance = F.try_divide(sum_squares - F.try_divide(total * total, count), count - 1)
    return F.sqrt(F.greatest(variance, F.lit(0.0)))


def _stable_mean(
    centre: Column, count: Column, int_sum: Column, frac_sum: Column
) -> Column:
    """Compute the mean from summed integer and fractional offsets from an integer centre.

    Summing the two parts separately avoids precision loss, so the mean is independent of row order.
    """
    remainder = F.try_mod(int_sum, count)
    return (
        centre
        + F.try_divide(int_sum - remainder, count)
        + F.try_divide(remainder + frac_sum, count)
    )


def _replicate_to_next_block(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit each reading, with a ``count``, in both its own ``block`` and the next one.

    Readings are partitioned by device and ``long_block``, then replicated after the shuffle. For
    skewed devices, duplicates are pre-aggregated and each block is partitioned separately.
    """
    readings = events.select("device_id", "event_ts", "temperature_c")
    group_duration = _BLOCKS_PER_GROUP * lookback
    n_rows, is_skewed = count_and_detect_skew(
        readings, ["device_id"], period_index("event_ts", group_duration)
    )
    unskewed = readings.filter(~is_skewed).withColumn("count", F.lit(1))
    skewed_counts = readings.filter(is_skewed).groupBy(*readings.columns).count()
    shuffle_input = (
        with_lookback(unskewed, "event_ts", block=group_duration, reach=lookback)
        .unionByName(
            with_lookback(skewed_counts, "event_ts", block=lookback, reach=lookback)
        )
        .select(F.col("block").alias("long_block"), *skewed_counts.columns)
    )
    repartitioned = repartition_for_sort(
        shuffle_input, ["long_block", "device_id"], 2 * n_rows
    )
    block = F.col("block")
    expected_long_block = F.when(is_skewed, block).otherwise(
        floor_div(block, _BLOCKS_PER_GROUP)
    )
    replicated = with_lookback(
        repartitioned, "event_ts", block=lookback, reach=lookback
    )
    return replicated.filter(F.col("long_block") == expected_long_block)


def rolling_outliers(
    events: DataFrame, lookback: timedelta = 5 * MINUTE, min_readings: int = 10
) -> DataFrame:
    """Return temperature outliers by rolling z-score over the preceding ``lookback`` period.

    Time is split into blocks of length ``lookback``, so a reading's lookback is the tail of the
    previous block plus the head of its own. This takes two running sums, whereas a sliding frame
    would re-aggregate the whole lookback for every reading.

    Eagerly counts ``events`` to decide how to partition the blocks.
    """
    # Put the numeric key first: sorting is slow on strings with a common prefix, like device IDs.
    block_window = Window.partitionBy("block", "device_id", "long_block")
    full_frame = block_window.orderBy("phase").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    head_frame = block_window.orderBy("phase").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_frame = block_window.orderBy(F.desc("phase")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def sum_over_lookback(term: Column) -> Column:
        is_replica = F.col("lent")
        weighted = F.col("count") * term
        head_sum = F.coalesce(
            F.sum(F.when(~is_replica, weighted)).over(head_frame), F.lit(0)
        )
        return head_sum + F.sum(F.when(is_replica, weighted).otherwise(0)).over(
            tail_frame
        )

    offset = F.col("temperature_c") - F.col("centre")
    n_past = F.col("n_past")
    int_sum = F.col("degrees")
    frac_sum = F.col("fractions")
    stddev = _sample_stddev(n_past, int_sum + frac_sum, F.col("squares"))
    outliers = (
        _replicate_to_next_block(events, lookback)
        .withColumn(
            "phase", F.pmod(F.unix_micros("event_ts"), F.lit(to_micros(lookback)))
        )
        .withColumn("centre", F.rint(F.avg("temperature_c").over(full_frame)))
        .withColumns(
            {
                "n_past": sum_over_lookback(F.lit(1)),
                "degrees": sum_over_lookback(F.rint(offset)),
                "fractions": sum_over_lookback(offset - F.rint(offset)),
                "squares": sum_over_lookback(offset * offset),
            }
        )
        .filter(~F.col("lent") & (n_past >= min_readings) & (stddev > MIN_STDDEV_C))
        .withColumn(
            "past_mean", _stable_mean(F.col("centre"), n_past, int_sum, frac_sum)
        )
        .withColumn(
            "z_score", F.try_divide(F.col("temperature_c") - F.col("past_mean"), stddev)
        )
        .filter(F.abs("z_score") > Z_SCORE_THRESHOLD + _ROUNDING_TOLERANCE)
        .select(
            "device_id",
            "event_ts",
            "temperature_c",
            "count",
            "n_past",
            "past_mean",
            "z_score",
        )
    )
    return repeat_rows(outliers, "count")


def sigma_clipped_baselines(
    events: DataFrame, iterations: int = 5, min_values: int = 10
) -> DataFrame:
    """Compute each device's mean and standard deviation with iterative sigma clipping.

    The readings are scanned once to build a histogram. A device's retained temperatures always
    form a contiguous range, so each iteration needs only the histogram and one state row per
    device. Devices that have converged are skipped.
    """
    value = F.col("temperature_c")
    histogram = materialize(events.groupBy("device_id", value).count())
    initial_stats = _histogram_stats(
        histogram.withColumn("mean_c", F.lit(0.0)), "device_id"
    )
    state = LookupTable.of(
        initial_stats.withColumn("n_values", F.col("n_kept")).filter(
            F.col("n_values") >= min_values
        )
    )

    max_distance = F.col("stddev_c") * (Z_SCORE_THRESHOLD + _ROUNDING_TOLERANCE)
    low = F.col("low")
    high = F.col("high")
    mean = F.col("mean_c")
    has_outliers = F.greatest(high - mean, mean - low) > max_distance
    is_inlier = value.between(low, high) & (F.abs(value - mean) <= max_distance)
    for iteration in range(iterations):
        # The first iteration includes all devices, to recompute each stddev around its own mean.
        needs_update = has_outliers if iteration else F.lit(True)
        inliers = state.join(histogram, ["device_id"]).filter(needs_update & is_inlier)
        clipped_stats = _histogram_stats(inliers, "device_id", "n_values")
        state = LookupTable.of(
            clipped_stats.unionByName(state.rows.filter(~needs_update))
        )
    return state.rows.select("device_id", "n_values", "n_kept", "mean_c", "stddev_c")


def _histogram_stats(histogram: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of a histogram per group.

    The input ``mean_c`` column is an initial estimate of the mean, used to centre the values.
    """
    value = F.col("temperature_c")
    count = F.col("count")
    centre = F.col("mean_c")
    n = F.sum(count)
    total = F.sum(count * (value - centre))
    sum_squares = F.sum(count * (value - centre) * (value - centre))
    has_variance = F.min(value) < F.max(value)
    return histogram.groupBy(*keys).agg(
        n.alias("n_kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.when(has_variance, F.max(centre) + total / n)
        .otherwise(F.min(value))
        .alias("mean_c"),
        F.when(has_variance, _sample_stddev(n, total, sum_squares))
        .otherwise(0.0)
        .alias("stddev_c"),
    )


def window_baselines(kpis: DataFrame, min_values: int = 10) -> LookupTable:
    """Compute the mean and standard deviation of each device's KPI window temperatures.

    Devices with fewer than ``min_values`` finite values or a near-constant temperature are omitted.
    """
    is_usable = (F.col("n_values") >= min_values) & (
        F.col("baseline_deviation") > MIN_STDDEV_C
    )
    return LookupTable.of(
        filter_not_null(kpis, "device_id")
        .filter(is_finite("avg_temperature_c"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_values"),
            F.avg("avg_temperature_c").alias("baseline_mean"),
            F.stddev_samp("avg_temperature_c").alias("baseline_deviation"),
        )
        .filter(is_usable)
        .drop("n_values")
    )


def score_windows(kpis: DataFrame, baselines: LookupTable) -> DataFrame:
    """Add each window's ``z_score`` against its device's baseline; drop windows without one."""
    z_score = (F.col("avg_temperature_c") - F.col("baseline_mean")) / F.col(
        "baseline_deviation"
    )
    return baselines.join(kpis, ["device_id"]).withColumn("z_score", z_score)


def filter_finite_measures(events: DataFrame) -> DataFrame:
    """Return events whose temperature and vibration are both finite."""
    return events.filter(is_finite("temperature_c") & is_finite("vibration_g"))


def fit_joint_models(history: DataFrame, min_rows: int = 30) -> LookupTable:
    """Fit a bivariate Gaussian to each device's measures, omitting near-degenerate fits."""
    stddev_c = F.stddev_samp("temperature_c")
    stddev_g = F.stddev_samp("vibration_g")
    covariance = F.covar_samp("temperature_c", "vibration_g")
    return LookupTable.of(
        filter_finite_measures(history)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("temperature_c").alias("mean_c"),
            F.avg("vibration_g").alias("mean_g"),
            stddev_c.alias("deviation_c"),
            stddev_g.alias("deviation_g"),
            F.try_divide(covariance, stddev_c * stddev_g).alias("correlation"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .filter(
            (F.least("deviation_c", "deviation_g") > 0.001)
            & (F.abs("correlation") < 0.999)
        )
    )


def joint_anomalies(
    events: DataFrame, models: LookupTable, threshold: float = JOINT_SCORE_THRESHOLD
) -> DataFrame:
    """Return events whose ``score``, the squared Mahalanobis distance, exceeds ``threshold``."""
    z_temp = (F.col("temperature_c") - F.col("mean_c")) / F.col("deviation_c")
    z_vib = (F.col("vibration_g") - F.col("mean_g")) / F.col("deviation_g")
    r = F.col("correlation")
    score = (z_temp * z_temp - 2 * r * z_temp * z_vib + z_vib * z_vib) / (1 - r * r)
    return (
        models.join(filter_finite_measures(events), ["device_id"])
        .select(*events.columns, score.alias("score"))
        .filter(F.col("score") > threshold)
    )
