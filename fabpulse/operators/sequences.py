"""Per-device event sequence patterns: alert cooldowns, heat before vibration, and inactivity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.times import to_micros, shift_time, period_index
from fabpulse.operators.ordered import READING_BLOCK, with_lookback

# Length of an alert block, in cooldowns. Parsed timestamps have millisecond precision, which bounds
# the distinct timestamps per block regardless of how many alerts a device raises.
COOLDOWNS_PER_BLOCK = 12


def with_notification_times(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Add ``notified_at`` to each alert, throttled to one notification per device and ``cooldown``.

    Each notification depends on the previous one. To avoid scanning all of a device's alerts in
    one task, time blocks compute in parallel the last notification for each possible first one.
    Only these transitions are scanned per device, which gives each block its initial state.
    Alerts remain individual rows; each block collects only their timestamps.
    """
    cooldown_micros = to_micros(cooldown)
    keys = ["device_id", "block"]
    bucketed = alerts.withColumn(
        "block", period_index("event_ts", COOLDOWNS_PER_BLOCK * cooldown)
    )
    bucketed = bucketed.withColumn("time", F.unix_micros("event_ts"))
    block_window = Window.partitionBy(*keys).orderBy("time")
    cooldown_window = block_window.rangeBetween(
        Window.unboundedPreceding, cooldown_micros - 1
    )
    blocks = (
        bucketed.withColumn("next", F.count("*").over(cooldown_window).cast("int"))
        .groupBy(*keys)
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(f"{name}s")
                for name in ("time", "next")
            )
        )
    )
    initial_states = (
        blocks.select(*keys, *_build_block_transitions(F.col("times"), F.col("nexts")))
        .repartition("device_id")
        .sortWithinPartitions(*keys)
        .mapInArrow(
            _make_block_scanner(cooldown_micros),
            "device_id string, block long, notified long",
        )
    )

    def append_if_due(notifications: Column, alert_time: Column) -> Column:
        is_due = alert_time >= F.element_at(notifications, -1) + cooldown_micros
        return F.when(is_due, F.array_append(notifications, alert_time)).otherwise(
            notifications
        )

    block_notifications = F.aggregate(
        "times", F.array("notified"), append_if_due
    ).alias("notices")
    latest_notification = F.array_max(
        F.filter("notices", lambda ts: ts <= F.col("time"))
    )
    return bucketed.join(
        blocks.join(initial_states, keys).select(*keys, block_notifications), keys
    ).select(
        *alerts.columns, F.timestamp_micros(latest_notification).alias("notified_at")
    )


def _build_block_transitions(times: Column, next_indices: Column) -> list[Column]:
    """Return a block's possible first notification times and the resulting last time for each.

    ``next_indices`` holds, for each alert, the index of the first alert after its cooldown.
    """

    def advance(index: Column, _: Column) -> Column:
        return F.when(
            next_indices[index] < F.size(times), next_indices[index]
        ).otherwise(index)

    def get_last_notification(first_index: Column) -> Column:
        return times[
            F.aggregate(
                F.array_repeat(F.lit(0), COOLDOWNS_PER_BLOCK), first_index, advance
            )
        ]

    candidates = F.sequence(F.lit(0), F.least(next_indices[0], F.size(times) - 1))
    return [
        F.transform(candidates, lambda first_index: times[first_index]).alias("firsts"),
        F.transform(candidates, get_last_notification).alias("lasts"),
    ]


def _make_block_scanner(
    cooldown_micros: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that finds the last notification before each block.

    A closure is serialized by value, so executors do not need this package installed.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_device = last_notified = None
        for batch in batches:
            columns = (
                batch[name].to_numpy(False) for name in ("device_id", "firsts", "lasts")
            )
            prior_notifications = []
            for device_id, first_times, last_times in zip(*columns):
                if device_id != current_device:
                    current_device = device_id
                    last_notified = first_times[0] - cooldown_micros
                prior_notifications.append(last_notified)
                if (
                    first_index := first_times.searchsorted(
                        last_notified + cooldown_micros
                    )
                ) < len(first_times):
                    last_notified = last_times[first_index]
            keys = batch.select(["device_id", "block"])
            yield keys.append_column(
                "notified", pa.array(prior_notifications, pa.int64())
            )

    return scan_blocks


def match_heat_then_vibration(peaks: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match each hot reading to the first vibration reading that follows within ``max_delay``.

    Uses one backward pass per block; a join would pair every hot reading with every later one.
    """
    lookahead_window = (
        Window.partitionBy("device_id", "block")
        .orderBy(F.desc("event_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    vibration = F.when(
        F.col("vibrating_g").isNotNull(), F.struct("event_ts", "vibrating_g", "lent")
    )
    # Emit a match only from the vibration reading's own block to avoid duplicates.
    is_match = ~F.col("then.lent") & (
        F.col("then.event_ts") <= shift_time("event_ts", max_delay)
    )
    return (
        with_lookback(peaks, "event_ts", max(READING_BLOCK, max_delay), max_delay)
        .withColumn("then", F.last(vibration, ignorenulls=True).over(lookahead_window))
        .filter(F.col("hot_c").isNotNull() & is_match)
        .select(
            "device_id",
            F.col("event_ts").alias("hot_ts"),
            F.col("hot_c").alias("temperature_c"),
            F.col("then.event_ts").alias("vibration_ts"),
            F.col("then.vibrating_g").alias("vibration_g"),
        )
    )


def merge_activity_intervals(
    intervals: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Merge activity intervals (``first_seen`` to ``event_ts``) per device and time bucket.

    Buckets are too short to contain a gap longer than ``gap_threshold``.
    """
    return (
        intervals.groupBy(
            "device_id", period_index("event_ts", gap_threshold).alias("slot")
        )
        .agg(
            F.min("first_seen").alias("first_seen"), F.max("event_ts").alias("event_ts")
        )
        .drop("slot")
    )


def find_inactivity_gaps(
    activity: DataFrame, now: Column, gap_threshold: timedelta
) -> DataFrame:
    """Find device activity gaps longer than ``gap_threshold``, including those open at ``now``."""
    next_start = F.lead("first_seen").over(
        Window.partitionBy("device_id").orderBy("first_seen")
    )
    return activity.select(
        "device_id", F.col("event_ts").alias("last_seen"), next_start.alias("back_at")
    ).filter(F.coalesce("back_at", now) > shift_time("last_seen", gap_threshold))
