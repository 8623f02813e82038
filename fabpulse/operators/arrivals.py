"""Broker arrival analysis: latency, clock skew, and their effect on streaming state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div
from fabpulse.functions.times import (
    HOUR,
    KPI_WINDOW,
    SECOND,
    millis_between,
    period_start,
    shift_time,
    period_index,
    utc_day,
)
from fabpulse.operators.distributions import quantiles
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.ordered import with_running_totals
from fabpulse.schemas import EVENT_SCHEMA
from fabpulse.storage.workspace import materialize

DELAYS_PER_BLOCK = 2**16


def latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 device-to-broker latency in ms, per site and arrival hour."""
    latencies = filter_not_null(events, "event_ts").select(
        "site",
        period_start("broker_ts", HOUR).alias("hour_start"),
        millis_between("event_ts", "broker_ts").alias("latency_ms"),
    )
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return quantiles(
        latencies,
        ["site", "hour_start"],
        "latency_ms",
        probabilities,
        count="n_messages",
    )


def clock_skew(
    events: DataFrame, tolerance_ms: int = 5000, min_messages: int = 10
) -> DataFrame:
    """Compute each device's exact median broker delay and flag clocks that are ahead or behind.

    The median comes from a histogram of delays, which avoids sorting all of a device's messages.
    """
    delay = F.col("median_delay_ms")
    histogram = (
        filter_not_null(events, "device_id", "event_ts")
        .groupBy(
            "device_id",
            millis_between("event_ts", "broker_ts").alias("median_delay_ms"),
        )
        .count()
    )
    cumulative = with_running_totals(
        histogram,
        ["device_id"],
        "median_delay_ms",
        floor_div(delay, DELAYS_PER_BLOCK),
        ["count"],
    )
    running_count = F.col("running_count")
    total = F.col("total_count")
    is_median = (2 * running_count >= total) & (
        2 * (running_count - F.col("count")) < total
    )
    clock_status = F.when(delay < -tolerance_ms, "ahead").when(
        delay > tolerance_ms, "behind"
    )
    return cumulative.filter(is_median & (total >= min_messages)).select(
        "device_id",
        total.alias("n_messages"),
        delay,
        clock_status.otherwise("ok").alias("clock"),
    )


def late_events_by_delay(
    events: DataFrame,
    delays_seconds: Sequence[int] = (0, 30, 60, 120, 600, 3600),
    window: timedelta = KPI_WINDOW,
    trigger_interval: timedelta = 10 * SECOND,
) -> DataFrame:
    """For each watermark delay, count events that would arrive after their window could close."""
    metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.sum("count").alias("n_events"),
            F.sum(
                F.when(_is_window_closed("newest", delay * SECOND), F.col("count"))
            ).alias("n_late"),
        )
        for delay in delays_seconds
    ]
    return (
        _count_by_batch_and_window(
            events, window, trigger_interval, newest=F.col("event_ts")
        )
        .agg(F.inline(F.array(*metrics)))
        .fillna(0)
        .withColumn("late_share", F.try_divide("n_late", "n_events"))
    )


def late_events_from_clock_skew(
    events: DataFrame,
    delay: timedelta = 30 * SECOND,
    window: timedelta = KPI_WINDOW,
    trigger_interval: timedelta = 10 * SECOND,
) -> DataFrame:
    """Count events that were late only because a device's clock skew advanced the watermark.

    All devices share one watermark. A late event is attributed to the device that set it if the
    event's window would still have been open with every event time capped at its arrival time.
    """
    counts = _count_by_batch_and_window(
        events,
        window,
        trigger_interval,
        leader=F.struct("event_ts", "device_id"),
        credible=F.least("event_ts", "broker_ts"),
    )
    return (
        counts.filter(
            _is_window_closed("leader.event_ts", delay)
            & ~_is_window_closed("credible", delay)
        )
        .groupBy("leader.device_id")
        .agg(
            F.sum("count").alias("n_lost"),
            F.min("batch").alias("first_loss"),
            F.max("batch").alias("last_loss"),
        )
    )


def _is_window_closed(max_event_ts_col: str, delay: timedelta) -> Column:
    return shift_time("window_end", delay) <= F.col(max_event_ts_col)


def _count_by_batch_and_window(
    events: DataFrame,
    window: timedelta,
    trigger_interval: timedelta,
    **max_exprs: Column,
) -> DataFrame:
    """Count events per arrival ``batch`` and ``window_end``.

    Each entry in ``max_exprs`` becomes a column holding its maximum over all earlier batches. Hours
    are processed in parallel, so only one row per hour goes through the global sort.
    """
    counts = materialize(
        events.groupBy(
            period_start("broker_ts", trigger_interval).alias("batch"),
            shift_time(period_start("event_ts", window), window).alias("window_end"),
        ).agg(
            F.count("*").alias("count"),
            *(F.max(max_exprs[name]).alias(name) for name in max_exprs),
        )
    ).withColumn("hour", period_index("batch", HOUR))
    frame_bounds = (Window.unboundedPreceding, -1)
    earlier_hours = Window.orderBy("hour").rowsBetween(*frame_bounds)
    within_hour = (
        Window.partitionBy("hour")
        .orderBy(F.unix_micros("batch"))
        .rangeBetween(*frame_bounds)
    )
    prior_maxima = counts.groupBy("hour").agg(
        *(
            F.max(F.max(name)).over(earlier_hours).alias(f"carried_{name}")
            for name in max_exprs
        )
    )
    return counts.join(prior_maxima, "hour").withColumns(
        {
            name: F.greatest(f"carried_{name}", F.max(name).over(within_hour))
            for name in max_exprs
        }
    )


def duplicates_beyond_horizon(
    events: DataFrame, horizons_seconds: Sequence[int] = (1, 10, 60, 600, 3600, 21600)
) -> DataFrame:
    """Count duplicated events that deduplication would miss at each state retention horizon.

    An event is missed if its last delivery arrives more than the horizon after its first.
    """
    duplicates = _summarize_deliveries(events).filter(F.col("n_deliveries") > 1)
    metrics = [
        F.struct(
            F.lit(horizon).alias("horizon_seconds"),
            F.count("*").alias("n_repeated"),
            F.count_if(F.col("last") > shift_time("first", horizon * SECOND)).alias(
                "n_missed"
            ),
        )
        for horizon in horizons_seconds
    ]
    return duplicates.agg(F.inline(F.array(*metrics))).withColumn(
        "missed_share", F.try_divide("n_missed", "n_repeated")
    )


def alert_sla_compliance(
    alerts: DataFrame, target: timedelta = 10 * SECOND
) -> DataFrame:
    """Count distinct alerts published within the SLA ``target``, per UTC day and site."""
    n_on_time = F.count_if(F.col("first") <= shift_time("event_ts", target))
    return (
        _summarize_deliveries(filter_not_null(alerts, "event_ts"))
        .groupBy(utc_day("first").alias("day"), "site")
        .agg(
            F.count("*").alias("n_alerts"),
            n_on_time.alias("n_on_time"),
            (n_on_time / F.count("*")).alias("on_time_share"),
            F.max(millis_between("event_ts", "first")).alias("max_delay_ms"),
        )
    )


def _summarize_deliveries(events: DataFrame) -> DataFrame:
    """Return each distinct event with ``n_deliveries`` and its ``first`` and ``last`` arrival."""
    return events.groupBy(*EVENT_SCHEMA.names).agg(
        F.count("*").alias("n_deliveries"),
        F.min("broker_ts").alias("first"),
        F.max("broker_ts").alias("last"),
    )
