"""Aggregate valid events into KPIs by window, session, line and day, and report on stored KPIs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.numbers import finite_or_null, is_finite
from fabpulse.functions.rules import is_alert
from fabpulse.functions.times import (
    MINUTE,
    hour_partition_columns,
    to_micros,
    period_start,
    shift_time,
    utc_day,
)
from fabpulse.schemas import KPI_SCHEMA

# Spark's watermark starts at the Unix epoch, so even the first batch would drop pre-1970 events as
# late. A device clock reset in a time zone ahead of UTC produces such timestamps. Sliding and
# session windows are therefore computed on event time shifted forward by this offset.
_CLOCK_LEAD = timedelta(days=2000 * 365)


def kpi_measures() -> list[Column]:
    """Return aggregate expressions for event count, mean temperature and maximum vibration."""
    return [
        F.count("*").alias("n_events"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.max("vibration_g").alias("max_vibration_g"),
    ]


def with_hour_partitions(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add the ``date`` and ``hour`` partition columns, derived from ``time_col``."""
    return df.withColumns(hour_partition_columns(time_col))


def with_window(events: DataFrame, window: str) -> DataFrame:
    """Add the start and exclusive end of each event's epoch-aligned tumbling window."""
    bounds = {
        "window_start": F.col("_window.start"),
        "window_end": F.col("_window.end"),
    }
    windowed_df = events.withColumn("_window", F.window("event_ts", window))
    return windowed_df.withColumns(bounds).drop("_window")


def windowed_kpis(
    events: DataFrame, window: str = "30 seconds", watermark: str | None = None
) -> DataFrame:
    """Compute batch or streaming KPIs per device and tumbling window. Null device IDs form a group.

    In a stream, a window is finalized once event time is ``watermark`` past its end. Spark partially
    aggregates before the shuffle, so a high-volume device shuffles one row per window and task.
    """
    keys = [F.col("device_id"), F.col("window_start"), F.col("window_end")]
    events = with_window(events, window)
    if watermark is not None:
        # The watermark starts at the epoch, so earlier windows close with the first window of 1970.
        clamped_ts = F.greatest("event_ts", F.timestamp_micros(F.lit(0)))
        events = events.withColumn("clock", clamped_ts).withWatermark(
            "clock", watermark
        )
        keys.insert(0, F.window("clock", window))
    return events.groupBy(*keys).agg(*kpi_measures()).select(*KPI_SCHEMA.names)


def sliding_line_kpis(
    events: DataFrame,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    watermark: str = "30 seconds",
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute KPIs and the alert rate per line over sliding windows."""
    offset = slide * (_CLOCK_LEAD // slide)
    window = F.window("clock", _to_interval_string(length), _to_interval_string(slide))
    return (
        _with_shifted_watermark(events, offset, watermark)
        .groupBy(window, "site", "line")
        .agg(*kpi_measures(), F.count_if(is_alert(limits)).alias("n_alerts"))
        .withColumns(
            {
                "window_start": shift_time("window.start", -offset),
                "window_end": shift_time("window.end", -offset),
                "alert_rate": F.col("n_alerts") / F.col("n_events"),
            }
        )
        .drop("window")
    )


def session_kpis(
    events: DataFrame, gap: timedelta = MINUTE, watermark: str = "30 seconds"
) -> DataFrame:
    """Compute KPIs per device and session window. A session ends ``gap`` after its last event."""
    return (
        _with_shifted_watermark(events, _CLOCK_LEAD, watermark)
        .groupBy(F.session_window("clock", _to_interval_string(gap)), "device_id")
        .agg(*kpi_measures())
        .withColumns(
            {
                "session_start": shift_time("session_window.start", -_CLOCK_LEAD),
                "session_end": shift_time("session_window.end", -_CLOCK_LEAD),
            }
        )
        .drop("session_window")
    )


def _with_shifted_watermark(
    events: DataFrame, offset: timedelta, watermark: str
) -> DataFrame:
    return events.withColumn("clock", shift_time("event_ts", offset)).withWatermark(
        "clock", watermark
    )


def _to_interval_string(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def daily_site_line_kpis(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute daily KPIs per line, per site and overall, with ``level`` identifying the grain.

    Events are pre-aggregated per device, so the three grouping sets expand only those aggregates.
    """
    per_device = events.groupBy(
        utc_day("event_ts").alias("day"), "site", "line", "device_id"
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_alert(limits)).alias("n_alerts"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.count("temperature_c").alias("temperature_weight"),
        F.max("vibration_g").alias("max_vibration_g"),
    )
    level = F.when(F.grouping("site") == 1, "all").when(F.grouping("line") == 1, "site")
    grouping_sets = [["day", "site", "line"], ["day", "site"], ["day"]]
    totals = per_device.groupingSets(grouping_sets, "day", "site", "line").agg(
        level.otherwise("line").alias("level"),
        F.sum("n_alerts").alias("n_alerts"),
        F.count_distinct("device_id").alias("n_devices"),
        *_additive_measures(),
    )
    return totals.select(
        "day",
        "level",
        "site",
        "line",
        "n_events",
        "n_alerts",
        "n_devices",
        _mean_temperature().alias("avg_temperature_c"),
        "max_vibration_g",
    )


def events_to_partial_aggregates(events: DataFrame) -> DataFrame:
    """Convert events for ``merge_partial_aggregates``, storing the mean as a sum and a weight."""
    return events.withColumns(
        {
            "n_events": F.lit(1).cast("long"),
            "temperature_sum": F.col("temperature_c"),
            "temperature_weight": F.col("temperature_c").isNotNull().cast("long"),
            "max_vibration_g": F.col("vibration_g"),
        }
    )


def kpis_to_partial_aggregates(kpis: DataFrame) -> DataFrame:
    """Convert stored KPIs for ``merge_partial_aggregates``, weighting finite means by event count."""
    return kpis.withColumns(
        {
            "temperature_sum": finite_or_null("avg_temperature_c") * F.col("n_events"),
            "temperature_weight": F.when(
                is_finite("avg_temperature_c"), F.col("n_events")
            ),
        }
    )


def merge_partial_aggregates(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial aggregates by ``keys``. The result can be merged again."""
    totals = partials.groupBy(*keys).agg(*_additive_measures())
    return totals.withColumn("avg_temperature_c", _mean_temperature())


def roll_up(partials: DataFrame, time_col: str, period: timedelta) -> DataFrame:
    """Merge partial aggregates per device and epoch-aligned period, keyed by ``period_start``."""
    return merge_partial_aggregates(
        partials, "device_id", period_start(time_col, period).alias("period_start")
    )


def _additive_measures() -> list[Column]:
    sum_cols = ("n_events", "temperature_sum", "temperature_weight")
    max_vibration = F.max("max_vibration_g").alias("max_vibration_g")
    return [*(F.sum(name).alias(name) for name in sum_cols), max_vibration]


def _mean_temperature() -> Column:
    return F.try_divide("temperature_sum", "temperature_weight")


def newest_hour(kpis: DataFrame) -> tuple[str, str] | None:
    """Return the latest ``(date, hour)`` partition, or None if the table is empty."""
    latest = kpis.select("date", "hour").orderBy(F.desc("date"), F.desc("hour")).first()
    return tuple(latest) if latest else None


def latest_windows(
    kpis: DataFrame, date_and_hour: tuple[str, str] | None = None, limit: int = 50
) -> DataFrame:
    """Return the latest device windows in one hour, which defaults to the table's most recent.

    The hour filter uses literals, so partition pruning limits the scan to that partition.
    """
    date, hour = date_and_hour or newest_hour(kpis) or (None, None)
    tiebreakers = (
        "device_id",
        "n_events",
        "avg_temperature_c",
        "max_vibration_g",
        "window_end",
    )
    return (
        kpis.filter((F.col("date") == date) & (F.col("hour") == hour))
        .orderBy(F.desc("window_start"), *tiebreakers)
        .limit(limit)
        .select(
            "window_start",
            "window_end",
            "device_id",
            "n_events",
            F.round("avg_temperature_c", 2).alias("avg_temperature_c"),
            "max_vibration_g",
        )
    )
