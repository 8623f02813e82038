"""Consumers that detect patterns in each device's event sequence.

Spark's arbitrary stateful operators would send all of a device's events to one task. Instead, these
consumers store pre-aggregated events in a table partitioned by hour and query it with regular joins
and windows. There is no watermark, so arbitrarily late events still correct earlier results.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.rules import is_hot, is_vibrating
from fabpulse.functions.times import HOUR, MINUTE, hour_folder, shift_time, period_index
from fabpulse.operators import sequences
from fabpulse.operators.events import (
    filter_alerts,
    filter_not_null,
    prefilter_alert_messages,
)
from fabpulse.operators.kpis import with_hour_partitions
from fabpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from fabpulse.storage.batch_log import BatchId
from fabpulse.storage.workspace import cached
from fabpulse.streaming.merges import MergeSink

_EVENT_KEY_SCHEMA = schema(device_id=STRING, event_ts=TIMESTAMP)


class PatternDetector(MergeSink):
    """Base class for pattern detectors. ``span`` is the pattern's time limit, at most one hour."""

    default_span: ClassVar[timedelta]
    interval = "10 seconds"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_LIMITS,
        span: timedelta | None = None,
    ) -> None:
        super().__init__(spark, path, limits)
        self._span = span or self.default_span
        if self._span > HOUR:
            raise ValueError(f"span must be an hour at most, not {span}")


class AlertPatternDetector(PatternDetector):
    """Stores one row per device and alert time, with the result in the ``bookkeeping`` columns.

    Each batch recomputes results only for its own devices, within the hours it can affect.
    """

    @abstractmethod
    def revise(
        self, new_df: DataFrame, existing_df: DataFrame, hours: set[int]
    ) -> DataFrame:
        """Merge both inputs and recompute their results. ``existing_df`` covers only ``hours``."""

    def worth_parsing(self, messages: DataFrame) -> DataFrame:
        return prefilter_alert_messages(messages, self._limits)

    def affected_hours(self, new_df: DataFrame) -> set[int]:
        """Return the hours within ``span`` of any new alert, as hours since the Unix epoch."""
        first_hour, last_hour = (
            period_index(shift_time("event_ts", delta), HOUR)
            for delta in (-self._span, self._span)
        )
        hours_df = new_df.select(
            F.explode(F.sequence(first_hour, last_hour))
        ).distinct()
        return {hour for (hour,) in hours_df.collect()}

    def merge_batch(self, changes: DataFrame, batch_id: BatchId) -> None:
        table = self._table
        if table.has_seen(str(batch_id)):
            return
        with cached(self.reduce(changes).select(*self.columns.names)) as new_df:
            hours = set() if table.is_empty() else self.affected_hours(new_df)
            existing_df = table.read_partitions(map(hour_folder, hours)).drop(
                *self.folders.names
            )
            device_ids = new_df.select("device_id").distinct()
            updates_df = self.revise(
                new_df, existing_df.join(device_ids, "device_id", "semi"), hours
            )
            merged_df = updates_df.unionByName(
                existing_df.join(device_ids, "device_id", "anti")
            )
            merged_df = table.balanced(with_hour_partitions(merged_df, "event_ts"))
            table.replace_partitions(merged_df, str(batch_id))


class AlertCooldown(AlertPatternDetector):
    """Groups alerts into at most one notification per device per ``span`` (default: 5 minutes)."""

    name = "cooldown"
    columns = schema(_EVENT_KEY_SCHEMA, n_alerts=LONG)
    bookkeeping = schema(notified_at=TIMESTAMP)
    default_span = 5 * MINUTE

    def changes(self, events: DataFrame) -> DataFrame:
        alerts = filter_alerts(events, "device_id", limits=self._limits)
        return alerts.select(*_EVENT_KEY_SCHEMA.names, F.lit(1).alias("n_alerts"))

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_EVENT_KEY_SCHEMA.names).agg(
            F.sum("n_alerts").alias("n_alerts")
        )

    def affected_hours(self, new_df: DataFrame) -> set[int]:
        """Extend to the next alert-free hour, since a late alert can shift later notifications."""
        hours = super().affected_hours(new_df)
        for hour in sorted(hours):
            while (hour := hour + 1) not in hours and self._table.has_partition(
                hour_folder(hour)
            ):
                hours.add(hour)
        return hours

    def revise(
        self, new_df: DataFrame, existing_df: DataFrame, hours: set[int]
    ) -> DataFrame:
        is_affected = period_index("notified_at", HOUR).isin(hours)
        alerts = self.reduce(
            new_df.union(existing_df.filter(is_affected).select(*new_df.columns))
        )
        return sequences.with_notification_times(alerts, self._span).unionByName(
            existing_df.filter(~is_affected)
        )

    def read(self) -> DataFrame:
        """Return each device's notifications and their alert counts so far."""
        notifications = self._table.read().groupBy("device_id", "notified_at")
        return notifications.agg(F.sum("n_alerts").alias("n_alerts"))


class HeatThenVibrationDetector(AlertPatternDetector):
    """Detects a device overheating, then vibrating strongly within ``span`` (default: 1 minute)."""

    name = "heat_then_vibration"
    columns = schema(_EVENT_KEY_SCHEMA, hot_c=DOUBLE, vibrating_g=DOUBLE)
    bookkeeping = schema(followed_by=schema(vibration_ts=TIMESTAMP, vibration_g=DOUBLE))
    default_span = MINUTE

    def changes(self, events: DataFrame) -> DataFrame:
        return filter_alerts(events, "device_id", limits=self._limits).select(
            *_EVENT_KEY_SCHEMA.names,
            F.when(is_hot(self._limits), F.col("temperature_c")).alias("hot_c"),
            F.when(is_vibrating(self._limits), F.col("vibration_g")).alias(
                "vibrating_g"
            ),
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name)
            for name in df.columns
            if name not in _EVENT_KEY_SCHEMA.names
        ]
        return df.groupBy(*_EVENT_KEY_SCHEMA.names).agg(*max_exprs)

    def revise(
        self, new_df: DataFrame, existing_df: DataFrame, hours: set[int]
    ) -> DataFrame:
        peak_readings = self.reduce(
            new_df.unionByName(existing_df, allowMissingColumns=True)
        )
        matches = sequences.match_heat_then_vibration(peak_readings, self._span).select(
            "device_id",
            F.col("hot_ts").alias("event_ts"),
            F.struct("vibration_ts", "vibration_g").alias("found"),
        )
        # Keep an existing match that is not found again: its vibration is just outside these hours.
        joined_df = peak_readings.join(matches, _EVENT_KEY_SCHEMA.names, "left")
        return joined_df.withColumn(
            "followed_by", F.coalesce("found", "followed_by")
        ).drop("found")

    def read(self) -> DataFrame:
        """Return each matched overheating event with the first known vibration that follows it."""
        return filter_not_null(self._table.read(), "followed_by").select(
            "device_id",
            F.col("event_ts").alias("hot_ts"),
            F.col("hot_c").alias("temperature_c"),
            "followed_by.*",
        )


class InactivityDetector(PatternDetector):
    """Detects devices that send no events for longer than ``span`` (default: 5 minutes).

    A gap is reported as soon as other devices advance event time. The table holds each device's
    first and last event time per ``span``. Whether a gap qualifies depends on the latest event
    across all devices, so gaps are computed on read rather than stored.
    """

    name = "silences"
    columns = schema(_EVENT_KEY_SCHEMA, first_seen=TIMESTAMP)
    default_span = 5 * MINUTE

    def changes(self, events: DataFrame) -> DataFrame:
        activity = filter_not_null(events, "device_id", "event_ts")
        return activity.select(
            *_EVENT_KEY_SCHEMA.names, F.col("event_ts").alias("first_seen")
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return with_hour_partitions(
            sequences.merge_activity_intervals(df, self._span), "event_ts"
        )

    def read(self) -> DataFrame:
        """Return all inactivity gaps so far, including ongoing ones."""
        activity = self._table.read()
        return sequences.find_inactivity_gaps(
            activity, activity.agg(F.max("event_ts")).scalar(), self._span
        )
