"""Sessionization of alerts into per-device episodes and per-line incidents.

An episode ends at a gap longer than ``max_gap``. Alerts within one time slot of that length always
belong to the same episode, so they are pre-aggregated. Even an alert storm then contributes only
one row per slot to the window sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.rules import is_alert
from fabpulse.functions.times import MINUTE, micros_between, shift_time, period_index
from fabpulse.operators.ordered import as_join_key, so_far


def device_episodes(alerts: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Group each device's alerts into episodes with start, end, alert count and peak values."""
    slots = alerts.groupBy("device_id", period_index("event_ts", max_gap)).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.count("*").alias("n_alerts"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.max("vibration_g").alias("max_vibration_g"),
    )
    return (
        _with_episode_ids(slots, ["device_id"], max_gap)
        .groupBy("device_id", "episode")
        .agg(
            F.min("first").alias("episode_start"),
            F.max("last").alias("episode_end"),
            F.sum("n_alerts").alias("n_alerts"),
            *(
                F.max(name).alias(name)
                for name in ("max_temperature_c", "max_vibration_g")
            ),
        )
        .drop("episode")
    )


def incidents(
    alerts: DataFrame, max_gap: timedelta = MINUTE, min_devices: int = 3
) -> DataFrame:
    """Find line-level episodes with at least ``min_devices`` devices, and which alerted first."""
    line_keys = ["site", "line"]
    slotted = alerts.withColumn("slot", as_join_key(period_index("event_ts", max_gap)))
    per_device = slotted.groupBy(*line_keys, "slot", "device_id").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    slots = _with_episode_ids(
        per_device.groupBy(*line_keys, "slot").agg(*bounds), line_keys, max_gap
    )
    return (
        per_device.join(
            slots.select(*line_keys, "slot", "episode"), [*line_keys, "slot"]
        )
        .groupBy(*line_keys, "episode", "device_id")
        .agg(*bounds)
        .groupBy(*line_keys, "episode")
        .agg(
            F.min("first").alias("incident_start"),
            F.max("last").alias("incident_end"),
            F.count("*").alias("n_devices"),
            F.min(F.struct("first", "device_id"))["device_id"].alias("first_device"),
        )
        .filter(F.col("n_devices") >= min_devices)
        .drop("episode")
    )


def reliability(
    events: DataFrame, max_gap: timedelta = MINUTE, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each device's mean uptime between episodes and mean episode duration, in seconds.

    All events are sessionized the same way as alerts to derive operating time, so time spent
    switched off does not inflate a device's reliability.
    """

    def aggregate_sessions(
        df: DataFrame, seconds_col: str, count_col: str
    ) -> DataFrame:
        duration = micros_between("episode_start", "episode_end")
        per_device = device_episodes(df, max_gap).groupBy("device_id")
        return per_device.agg(
            (F.sum(duration) / 1e6).alias(seconds_col), F.count("*").alias(count_col)
        )

    alert_totals = aggregate_sessions(
        events.filter(is_alert(limits)), "alert_seconds", "n_episodes"
    )
    healthy_seconds = F.col("working_seconds") - F.col("alert_seconds")
    return (
        aggregate_sessions(events, "working_seconds", "n_sessions")
        .join(alert_totals, "device_id", "left")
        .fillna(0)
        .withColumn(
            "seconds_between_episodes", F.try_divide(healthy_seconds, "n_episodes")
        )
        .withColumn("seconds_per_episode", F.try_divide("alert_seconds", "n_episodes"))
    )


def _with_episode_ids(
    slots: DataFrame, keys: list[str], max_gap: timedelta
) -> DataFrame:
    """Assign an ``episode`` ID to each slot based on its ``first`` and ``last`` alert times."""
    window_spec = Window.partitionBy(*keys).orderBy("first")
    is_new_episode = F.col("first") > shift_time(
        F.lag("last").over(window_spec), max_gap
    )
    flagged = slots.withColumn("after_pause", is_new_episode)
    return flagged.withColumn(
        "episode", F.count_if("after_pause").over(so_far(window_spec))
    )
