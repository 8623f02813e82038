"""Distribution statistics: approximate quantiles and distinct device counts, and exact drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabpulse.functions.numbers import is_finite
from fabpulse.functions.times import DAY, HOUR, period_start
from fabpulse.operators.ordered import with_running_totals
from fabpulse.schemas import MEASURE_COLUMNS

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4000
# Each HyperLogLog sketch has 2 ** 13 registers, for a standard error of about 1.2%.
SKETCH_BITS = 13
BLOCKS_PER_DEGREE = 4


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Compute the exact row count and approximate quantiles of ``value_col`` for each group.

    ``probabilities`` is keyed by output column name, and ``count`` names the row count column.
    """
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count), estimates.alias("quantiles"))
        .select(*keys, count, *quantile_cols)
    )


def device_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p05, p50, p95 and p99 of both measures per device, ignoring non-finite values."""
    values = events.unpivot("device_id", MEASURE_COLUMNS, "measure", "value").filter(
        is_finite("value")
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return quantiles(
        values, ["device_id", "measure"], "value", probabilities, count="n_values"
    )


def active_devices(events: DataFrame) -> DataFrame:
    """Count readings and estimate distinct devices per site by hour, by day and overall.

    HyperLogLog sketches are built once per hour, then merged for the daily and overall estimates.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS)
    hourly = events.groupBy("site", period_start("event_ts", HOUR).alias("hour")).agg(
        F.count("*").alias("n_readings"), sketch.alias("sketch")
    )
    start_by_grain = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        hourly.select("*", F.inline(F.array(*periods)))
        .groupBy("site", "grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_devices"),
        )
    )


def temperature_drift(
    history: DataFrame, current: DataFrame, min_values: int = 20
) -> DataFrame:
    """Measure the drift between each device's historical and current temperatures.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    samples = history.select(
        "device_id", "temperature_c", F.lit(True).alias("is_past")
    ).unionByName(
        current.select("device_id", "temperature_c", F.lit(False).alias("is_past"))
    )
    histogram = samples.groupBy("device_id", "temperature_c").agg(
        F.count_if("is_past").alias("past"),
        F.count_if(~F.col("is_past")).alias("present"),
    )
    block = F.floor(F.col("temperature_c") * BLOCKS_PER_DEGREE)
    cumulative = with_running_totals(
        histogram, ["device_id"], "temperature_c", block, ["past", "present"]
    )
    n_history = F.col("total_past")
    n_current = F.col("total_present")
    cdf_diff = F.abs(
        F.col("running_past") / n_history - F.col("running_present") / n_current
    )
    return (
        cumulative.filter(F.least(n_history, n_current) >= min_values)
        .groupBy(
            "device_id", n_history.alias("n_history"), n_current.alias("n_current")
        )
        .agg(F.max(cdf_diff).alias("distance"))
    )
