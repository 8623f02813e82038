"""Consumers that append to Parquet tables through Spark's file sink, with exactly-once semantics."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fabpulse.config import DEFAULT_LIMITS, EARLIEST, Limits
from fabpulse.operators import kpis
from fabpulse.operators.events import filter_valid_events, message_text
from fabpulse.schemas import (
    CURATED_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    MESSAGE_METADATA_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from fabpulse.storage.files import FileSystemClient
from fabpulse.storage.workspace import read_folder
from fabpulse.streaming.branch import Consumer


class AppendSink(Consumer):
    """Appends ``rows(stream_df)`` to ``path``. Windows close after the ``watermark`` delay."""

    columns: ClassVar[StructType]
    partition_by: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_LIMITS,
        *,
        watermark: str = "30 seconds",
        trigger: str | None = None,
    ) -> None:
        self.uri = path
        self.outputs = (path,)
        self.interval = trigger
        self._spark = spark
        self._limits = limits
        self._watermark = watermark

    @abstractmethod
    def rows(self, stream_df: DataFrame, /) -> DataFrame:
        """Transform the input stream into the rows to write."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.rows(stream_df).select(*self.columns.names).writeStream
        return (
            writer.format("parquet")
            .option("path", self.uri)
            .partitionBy(*self.partition_by)
        )

    def read(self) -> DataFrame:
        """Read the output of committed batches, ignoring files from failed attempts."""
        return read_folder(self._spark, self.uri, self.columns)


class MessageTextSink(AppendSink):
    """Writes every message's key and value as strings."""

    name = "message_text"
    takes_messages = True
    columns = schema(key=STRING, value=STRING)

    def rows(self, messages: DataFrame) -> DataFrame:
        return message_text(messages)


class EventHistory(AppendSink):
    """Writes every message as a typed event, without filtering.

    Also acts as a ``Source`` of already parsed events for other consumers, and preserves readings
    for backfills and reports beyond the topic's retention period.
    """

    name = "history"
    columns = schema(MESSAGE_METADATA_SCHEMA, EVENT_SCHEMA)

    def rows(self, events: DataFrame) -> DataFrame:
        return events

    def stream(
        self, checkpoint: str, starting_offsets: str | DataFrame = EARLIEST
    ) -> DataFrame:
        """Stream the events of committed batches from the beginning of the table."""
        if not isinstance(starting_offsets, str) or starting_offsets != EARLIEST:
            raise ValueError("the event history can only be read from its beginning")
        # A reader may start before the writer, and Spark requires the source directory to exist.
        FileSystemClient(self._spark).make_folder(self.uri)
        return self._spark.readStream.schema(self.columns).parquet(self.uri)


class CleanEventSink(AppendSink):
    """Writes events that pass validation as they arrive."""

    name = "clean_events"
    columns = EVENT_SCHEMA

    def rows(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events, limits=self._limits)


class CuratedKpiSink(AppendSink):
    """Writes KPIs per device and window to hourly partitions once each window closes.

    By default each aggregation task writes its own files. Setting ``writers_per_hour`` adds a
    shuffle that limits each batch to that many files per hourly partition.
    """

    name = "curated"
    columns = CURATED_SCHEMA
    partition_by = ("date", "hour")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_LIMITS,
        *,
        window: str = "30 seconds",
        watermark: str = "30 seconds",
        trigger: str = "10 seconds",
        writers_per_hour: int | None = None,
    ) -> None:
        super().__init__(spark, path, limits, watermark=watermark, trigger=trigger)
        self._window = window
        self._writers_per_hour = writers_per_hour

    def rows(self, events: DataFrame) -> DataFrame:
        valid_df = filter_valid_events(events, limits=self._limits)
        kpis_df = kpis.with_hour_partitions(
            kpis.windowed_kpis(valid_df, self._window, self._watermark)
        )
        if self._writers_per_hour is None:
            return kpis_df
        salt = F.pmod(F.xxhash64("device_id"), F.lit(self._writers_per_hour))
        return kpis_df.repartition(*self.partition_by, salt)


class SlidingLineKpiSink(AppendSink):
    """Writes each line's KPIs and alert rate over five-minute windows sliding by one minute."""

    name = "line_kpis"
    columns = schema(
        site=STRING,
        line=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        n_events=LONG,
        avg_temperature_c=DOUBLE,
        max_vibration_g=DOUBLE,
        n_alerts=LONG,
        alert_rate=DOUBLE,
    )

    def rows(self, events: DataFrame) -> DataFrame:
        valid_df = filter_valid_events(events, limits=self._limits)
        return kpis.sliding_line_kpis(
            valid_df, watermark=self._watermark, limits=self._limits
        )


class DeviceSessionSink(AppendSink):
    """Writes KPIs per device and session window once the session closes."""

    name = "sessions"
    # Merge sessions locally to avoid skew from shuffling all of a hot key's events to one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    columns = schema(
        device_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        n_events=LONG,
        avg_temperature_c=DOUBLE,
        max_vibration_g=DOUBLE,
    )

    def rows(self, events: DataFrame) -> DataFrame:
        valid_df = filter_valid_events(events, "device_id", limits=self._limits)
        return kpis.session_kpis(valid_df, watermark=self._watermark)
