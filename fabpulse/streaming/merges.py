"""Sinks that incrementally maintain a table by merging each micro-batch into it.

The table is the only state, so late events are never dropped and no state builds up on executors.
Each batch is reduced to one row per key before the merge, only affected partitions are read and
rewritten, and batches retried after a restart are detected by batch ID.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.operators.events import filter_valid_events, filter_not_null
from fabpulse.operators.kpis import (
    merge_partial_aggregates,
    events_to_partial_aggregates,
    with_hour_partitions,
    with_window,
)
from fabpulse.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    HOUR_PARTITION_SCHEMA,
    KPI_SCHEMA,
    LONG,
    MEASURE_COLUMNS,
    TIMESTAMP,
    schema,
)
from fabpulse.storage.batch_log import BatchId
from fabpulse.storage.partitioned import PartitionedTable
from fabpulse.streaming.branch import Consumer, for_each_batch


class MergeSink(Consumer):
    """Merges ``changes(events)`` into the table at ``path`` using ``reduce``."""

    # Output columns, internal columns stored only for merging, and partition columns.
    columns: ClassVar[StructType]
    bookkeeping: ClassVar[StructType] = schema()
    folders: ClassVar[StructType] = HOUR_PARTITION_SCHEMA
    # Each merge rewrites the affected partitions, so a longer interval amortizes the cost.
    interval = "1 minute"

    def __init__(
        self, spark: SparkSession, path: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        self.outputs = (path,)
        self._limits = limits
        table_schema = schema(self.columns, self.bookkeeping, self.folders)
        self._table = PartitionedTable(spark, path, table_schema, self.folders.names)

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Convert each relevant event to an input row for ``reduce``."""

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key for ``merge_batch``. Must be associative and commutative."""

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(self.changes(events), self.merge_batch)

    def merge_batch(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch into the table, unless it has already been applied."""
        reduced_df = self.reduce(changes).select(*self._table.columns.names)
        self._table.merge(
            str(batch_id),
            reduced_df,
            lambda existing_df, new_df: self.reduce(new_df.unionByName(existing_df)),
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read().select(*self.columns.names)


class MinuteKpiSink(MergeSink):
    """Maintains KPIs per device and minute, updating them when late events arrive."""

    name = "minute_kpis"
    columns = KPI_SCHEMA
    bookkeeping = schema(temperature_sum=DOUBLE, temperature_weight=LONG)

    def changes(self, events: DataFrame) -> DataFrame:
        valid_events = filter_valid_events(events, limits=self._limits).select(
            "device_id", "event_ts", *MEASURE_COLUMNS
        )
        return events_to_partial_aggregates(with_window(valid_events, "1 minute"))

    def reduce(self, df: DataFrame) -> DataFrame:
        return with_hour_partitions(
            merge_partial_aggregates(df, "device_id", "window_start", "window_end")
        )


class DeviceStateSink(MergeSink):
    """Maintains each device's latest valid event by event time, and its valid event count.

    Device state cannot be partitioned by hour, so each batch writes its own delta partition.
    Deltas are merged on read and compacted into one partition every ``parts`` batches.
    """

    name = "device_state"
    columns = schema(EVENT_SCHEMA, n_events=LONG)
    bookkeeping = schema(broker_ts=TIMESTAMP, partition_id=LONG, msg_offset=LONG)
    folders = schema(part=LONG)
    parts: ClassVar[int] = 60

    def changes(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events, "device_id", limits=self._limits).withColumn(
            "n_events", F.lit(1)
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        order_cols = ["event_ts", *self.bookkeeping.names]
        value_cols = [
            name
            for name in EVENT_SCHEMA.names
            if name not in ("device_id", *order_cols)
        ]
        latest_event = F.max(F.struct(*order_cols, *value_cols))
        return (
            df.groupBy("device_id")
            .agg(latest_event.alias("newest"), F.sum("n_events").alias("n_events"))
            .select("device_id", "newest.*", "n_events")
        )

    def merge_batch(self, changes: DataFrame, batch_id: BatchId) -> None:
        if self._table.has_seen(str(batch_id)):
            return
        part = (batch_id.number + 1) % self.parts
        partitions = [f"part={part}"] if part else self._table.partitions()
        existing_df = self._table.read_partitions(partitions).drop("part")
        merged_df = self.reduce(changes.select(*existing_df.columns).union(existing_df))
        self._table.replace_partitions(
            merged_df.withColumn("part", F.lit(part)), str(batch_id), partitions
        )

    def read(self) -> DataFrame:
        return self.reduce(self._table.read()).select(*self.columns.names)


class DedupAlertSink(MergeSink):
    """Deduplicates an alert topic, tracking each alert's delivery count and first delivery time."""

    name = "alert_table"
    columns = schema(EVENT_SCHEMA, n_deliveries=LONG, first_delivered=TIMESTAMP)

    def changes(self, events: DataFrame) -> DataFrame:
        delivery_cols = {
            "n_deliveries": F.lit(1),
            "first_delivered": F.col("broker_ts"),
        }
        return (
            filter_not_null(events, "event_ts")
            .withColumns(delivery_cols)
            .select(*self.columns.names)
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        alerts = df.groupBy(*EVENT_SCHEMA.names).agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.min("first_delivered").alias("first_delivered"),
        )
        return with_hour_partitions(alerts, "event_ts")


class DedupEventSink(MergeSink):
    """Deduplicates valid events, regardless of how late a duplicate arrives.

    Duplicates share an event time, so a batch is compared only with the hourly partitions it
    affects. Only new rows are appended, which makes batch retries idempotent.
    """

    name = "distinct_events"
    columns = EVENT_SCHEMA
    # Parallelize the write: rows are not aggregated, and nearly all land in one hourly partition.
    writers_per_hour: ClassVar[int] = 8

    def changes(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events, limits=self._limits).select(
            *EVENT_SCHEMA.names
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return with_hour_partitions(df.distinct(), "event_ts")

    def merge_batch(self, changes: DataFrame, batch_id: BatchId) -> None:
        self._table.append_new(self.reduce(changes), self.writers_per_hour)
