"""Alert analysis: device rankings, threshold sweeps, and reconciliation against the KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.rules import is_alert, is_vibrating
from fabpulse.functions.times import (
    HOUR,
    KPI_WINDOW,
    MINUTE,
    period_start,
    shift_time,
    period_index,
    utc_day,
)
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.ordered import READING_BLOCK, value_runs, with_neighbours

_MICROSECOND = timedelta(microseconds=1)


def top_devices(
    events: DataFrame, top_n: int = 10, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the ``top_n`` devices by alert count per UTC day and site.

    Each task keeps only its local top N rows.
    """
    rank_window = Window.partitionBy("day", "site").orderBy(
        F.desc("n_alerts"), "device_id"
    )
    return (
        events.groupBy(utc_day("event_ts").alias("day"), "site", "device_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_alert(limits)).alias("n_alerts"),
        )
        .filter(F.col("n_alerts") > 0)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("day", "site", "rank", "device_id", "n_events", "n_alerts")
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_events"))
    )


def threshold_sweep(
    events: DataFrame,
    temperatures_c: Sequence[int] = (80, 85, 90, 95),
    vibrations_mg: Sequence[int] = (300, 500, 700, 1000),
) -> DataFrame:
    """Count alerts and alerting devices for every combination of thresholds.

    Events are aggregated once by the highest thresholds they exceed, and each combination is then
    evaluated against those counts.
    """

    def highest_exceeded(measure: str, thresholds: Sequence[int], scale: int) -> Column:
        descending = sorted(thresholds, reverse=True)
        return F.coalesce(
            *(F.when(F.col(measure) > limit / scale, limit) for limit in descending)
        )

    counts = events.groupBy(
        "device_id",
        highest_exceeded("temperature_c", temperatures_c, 1).alias("above_c"),
        highest_exceeded("vibration_g", vibrations_mg, 1000).alias("above_mg"),
    ).count()
    # A zero-count row ensures every combination appears in the output, even for empty input.
    placeholder = events.sparkSession.range(1, numPartitions=1).toDF("count")
    too_hot = F.col("above_c") >= F.col("temperature_limit")
    is_alerting = too_hot | (F.col("above_mg") >= F.col("vibration_limit_mg"))
    n_alerts = F.sum(F.when(is_alerting, F.col("count")).otherwise(0))
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("temperature_limit", F.explode(F.lit(list(temperatures_c))))
        .withColumn("vibration_limit_mg", F.explode(F.lit(list(vibrations_mg))))
        .groupBy("temperature_limit", "vibration_limit_mg")
        .agg(
            n_alerts.alias("n_alerts"),
            F.count_distinct(F.when(is_alerting, F.col("device_id"))).alias(
                "n_devices"
            ),
            F.try_divide(n_alerts, F.sum("count")).alias("alert_rate"),
        )
    )


def debounce_sweep(
    events: DataFrame,
    min_streaks: Sequence[int] = (1, 2, 3, 5, 10),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count the reports that remain after debouncing alerts at each minimum streak length.

    A streak is a device's run of consecutive alerting timestamps. Each streak of at least the
    minimum length counts as one report. ``covered_share`` is the fraction of all alerting
    timestamps that fall in such streaks, or null if there are no alerts.
    """
    alert_flags = events.groupBy("device_id", "event_ts").agg(
        F.bool_or(is_alert(limits)).alias("alerts")
    )
    runs = value_runs(
        alert_flags,
        ["device_id"],
        "event_ts",
        period_index("event_ts", READING_BLOCK),
        "alerts",
    )
    length = F.col("length")
    placeholder = events.sparkSession.range(1).select(
        F.lit(None).cast("string"), "id", "id"
    )
    per_device = (
        runs.filter("alerts")
        .groupBy("device_id", length)
        .count()
        .union(placeholder)
        .withColumn("min_streak", F.explode(F.lit(list(min_streaks))))
        .withColumn(
            "n_reports",
            F.when(length >= F.col("min_streak"), F.col("count")).otherwise(0),
        )
        .groupBy("min_streak", "device_id")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum(F.col("n_reports") * length).alias("n_covered"),
            F.sum(F.col("count") * length).alias("n_instants"),
        )
    )
    return per_device.groupBy("min_streak").agg(
        F.sum("n_reports").alias("n_reports"),
        F.count_if(F.col("n_reports") > 0).alias("n_devices"),
        F.try_divide(F.sum("n_covered"), F.sum("n_instants")).alias("covered_share"),
    )


def with_kpi_context(
    alerts: DataFrame, kpis: DataFrame, max_age: timedelta = 10 * MINUTE
) -> DataFrame:
    """As-of join each alert to its device's latest completed KPI window, at most ``max_age`` old.

    A window is valid from its end until the next window ends. Exploding that interval by minute
    turns the range join into an equi-join in which each alert is compared with only a few windows.
    """
    measures = ("n_events", "avg_temperature_c", "max_vibration_g")
    deduplicated = (
        filter_not_null(kpis, "device_id")
        .groupBy("device_id", "window_end")
        .agg(F.max(F.struct(*measures)).alias("kpi"))
    )
    ordered = with_neighbours(
        deduplicated,
        ["device_id"],
        "window_end",
        period_index("window_end", HOUR),
        ["window_end"],
    )
    valid_until = F.least(
        shift_time("next.window_end", -_MICROSECOND), shift_time("window_end", max_age)
    )
    intervals = ordered.select(
        F.col("device_id").alias("kpi_device"),
        "window_end",
        "kpi",
        valid_until.alias("until"),
    ).withColumn(
        "minute",
        F.explode(
            F.sequence(
                period_index("window_end", MINUTE), period_index("until", MINUTE)
            )
        ),
    )
    join_condition = (
        (F.col("device_id") == F.col("kpi_device"))
        & (period_index("event_ts", MINUTE) == F.col("minute"))
        & F.col("event_ts").between(F.col("window_end"), F.col("until"))
    )
    return alerts.join(intervals, join_condition, "left").select(
        *alerts.columns, "window_end", "kpi.*"
    )


def unmatched_vibration_peaks(
    alerts: DataFrame,
    kpis: DataFrame,
    window: timedelta = KPI_WINDOW,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return device windows whose vibration peak is missing from either the alerts or the KPIs."""
    alert_peaks = filter_not_null(
        alerts.filter(is_vibrating(limits)), "event_ts"
    ).select(
        "device_id",
        period_start("event_ts", window).alias("window_start"),
        F.col("vibration_g").alias("alert_max"),
    )
    kpi_peaks = kpis.select(
        "device_id", "window_start", F.col("max_vibration_g").alias("kpi_max")
    )
    alert_max = F.col("alert_max")
    kpi_max = F.col("kpi_max")
    finding = F.when(
        kpi_max > F.coalesce(alert_max, F.lit(limits.vibration_g)), "alert_missing"
    )
    finding = finding.when(
        alert_max > F.coalesce(kpi_max, F.lit(float("-inf"))), "kpi_missing"
    )
    return (
        alert_peaks.unionByName(kpi_peaks, allowMissingColumns=True)
        .groupBy("device_id", "window_start")
        .agg(F.max(alert_max).alias("alert_max"), F.max(kpi_max).alias("kpi_max"))
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )
