"""Per-device history: placements, status durations, stuck sensors and missing readings.

Readings are first reduced to one row per device and timestamp, which also removes duplicates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.numbers import floor_div, is_finite
from fabpulse.functions.rules import derived_status, is_hot, is_vibrating, status_name
from fabpulse.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    utc_day,
)
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.ordered import (
    READING_BLOCK,
    count_and_detect_skew,
    repartition_for_sort,
    value_runs,
    with_neighbours,
)


def _max_per_timestamp(events: DataFrame, **measures: Column) -> DataFrame:
    """Return one row per device and timestamp, with its ``block`` and the max of each measure.

    Deduplication reuses the sort that window functions over a device's block already need, which
    saves a shuffle. Skewed devices are pre-aggregated to avoid overloading a task.
    """
    keys = ["device_id", "event_ts"]
    block = period_index("event_ts", READING_BLOCK)
    readings = events.withColumns(measures).select(*keys, *measures)
    n_rows, is_skewed = count_and_detect_skew(readings, ["device_id"], block)
    max_exprs = [F.max(name).alias(name) for name in measures]
    pre_aggregated = readings.filter(is_skewed).groupBy(*keys).agg(*max_exprs)
    shuffle_input = readings.filter(~is_skewed).unionByName(pre_aggregated)

    block_window = Window.partitionBy("device_id", "block").orderBy("event_ts")
    timestamp_frame = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    # Besides this sort, a task may hold two more, wider copies of each row in a later aggregation.
    return (
        repartition_for_sort(shuffle_input, ["device_id", block], 4 * n_rows)
        .withColumn("block", block)
        .withColumns({name: F.max(name).over(timestamp_frame) for name in measures})
        .withColumn(
            "is_first", F.row_number().over(block_window) == F.rank().over(block_window)
        )
        .filter("is_first")
        .drop("is_first")
    )


def _device_value_runs(
    readings: DataFrame, block: Column, value_col: str, min_length: int = 1
) -> DataFrame:
    return value_runs(readings, ["device_id"], "event_ts", block, value_col, min_length)


def placement_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's site and line.

    Each placement is valid until the next one begins.
    """
    placements = (
        filter_not_null(events, "device_id", "event_ts", "site", "line")
        .groupBy("device_id", "event_ts")
        .agg(F.min(F.struct("site", "line")).alias("place"))
    )
    return _device_value_runs(
        placements, period_index("event_ts", READING_BLOCK), "place"
    ).select(
        "device_id",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "place.*",
        F.col("length").alias("n_instants"),
    )


def stuck_temperatures(events: DataFrame, min_instants: int = 10) -> DataFrame:
    """Find each device's runs of identical temperatures over at least ``min_instants`` timestamps.

    Eagerly counts ``events`` to decide how to partition the blocks.
    """
    valid_events = filter_not_null(events, "device_id", "event_ts").filter(
        is_finite("temperature_c")
    )
    readings = _max_per_timestamp(valid_events, temperature_c=F.col("temperature_c"))
    return _device_value_runs(
        readings, F.col("block"), "temperature_c", min_instants
    ).select(
        "device_id",
        "run_start",
        "run_end",
        "temperature_c",
        F.col("length").alias("n_instants"),
    )


def status_durations(
    events: DataFrame, max_hold: timedelta = MINUTE, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the seconds spent in each status and the transitions into it, per device and UTC day.

    A status lasts until the device's next reading, capped at ``max_hold``. Each block of readings
    is aggregated independently, and intervals that cross block boundaries are added afterwards.

    Eagerly counts ``events`` to decide how to partition the blocks.
    """

    def capped_duration(start: str, end: str) -> Column:
        return F.least(
            F.coalesce(micros_between(start, end), F.lit(0)), F.lit(to_micros(max_hold))
        )

    status = F.col("status")
    previous_status = F.col("previous.status")
    flags = _max_per_timestamp(
        events, hot=is_hot(limits), vibrating=is_vibrating(limits)
    )
    readings = flags.withColumn("status", status_name(F.col("hot"), F.col("vibrating")))
    block_totals = (
        with_neighbours(
            readings, ["device_id", "block"], "event_ts", None, ["event_ts", "status"]
        )
        .groupBy("device_id", "block", status)
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.sum(capped_duration("event_ts", "next.event_ts")).alias("held"),
            F.count_if(status != previous_status).alias("n_changes"),
            F.bool_or(F.isnull("previous")).alias("opens_block"),
            F.max(F.when(F.isnull("next"), F.col("event_ts"))).alias("closes_block_at"),
        )
        .withColumn("at_edge", F.col("opens_block") | F.isnotnull("closes_block_at"))
    )
    # Among boundary rows, a block's last status sorts directly before the next block's first.
    ordered = with_neighbours(
        block_totals, ["device_id", "at_edge"], "first_ts", None, ["first_ts", "status"]
    )
    is_boundary_transition = F.col("opens_block") & ~status.eqNullSafe(previous_status)
    return ordered.groupBy("device_id", utc_day("first_ts").alias("day"), status).agg(
        (
            F.sum(F.col("held") + capped_duration("closes_block_at", "next.first_ts"))
            / 1e6
        ).alias("seconds"),
        (F.sum("n_changes") + F.count_if(is_boundary_transition)).alias("n_entries"),
    )


def completeness(events: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Infer each device's reporting interval from its most frequent gap and count missed readings.

    Gaps are rounded to seconds. Those above ``max_gap_seconds`` are ignored, as the device is
    assumed to be switched off.
    """
    timestamps = (
        filter_not_null(events, "device_id", "event_ts")
        .select("device_id", "event_ts")
        .distinct()
    )
    ordered = with_neighbours(
        timestamps,
        ["device_id"],
        "event_ts",
        period_index("event_ts", READING_BLOCK),
        ["event_ts"],
    )
    gap_seconds = floor_div(
        micros_between("event_ts", "next.event_ts") + 500_000, 1_000_000
    )
    frequency_window = Window.partitionBy("device_id").orderBy(F.desc("count"), "pause")
    missed_per_gap = F.floor(F.col("pause") / F.col("interval_seconds") - 0.5)
    n_received = F.sum("count")
    n_missed = F.sum(F.col("count") * F.greatest(missed_per_gap, F.lit(0)))
    return (
        ordered.filter(gap_seconds.between(1, max_gap_seconds))
        .groupBy("device_id", gap_seconds.alias("pause"))
        .count()
        .withColumn("interval_seconds", F.first("pause").over(frequency_window))
        .groupBy("device_id", "interval_seconds")
        .agg(
            n_received.alias("n_received"),
            n_missed.alias("n_missed"),
            (n_received / (n_received + n_missed)).alias("completeness"),
        )
    )


def status_agreement(events: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count each device's readings by reported status and the status derived from its measures."""
    derived = derived_status(limits)
    return (
        events.groupBy(
            "device_id",
            F.col("status").alias("reported_status"),
            derived.alias("derived_status"),
        )
        .agg(F.count("*").alias("n_readings"))
        .withColumn(
            "agrees", F.col("reported_status").eqNullSafe(F.col("derived_status"))
        )
    )
