"""Console consumers for inspecting a topic or a running application during development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.operators.events import filter_valid_events, message_text
from fabpulse.operators.kpis import windowed_kpis, with_hour_partitions
from fabpulse.storage.batch_log import BatchId
from fabpulse.storage.workspace import cached
from fabpulse.streaming.branch import Consumer, for_each_batch


def _build_console_writer(
    stream: DataFrame, title: str, rows_per_batch: int
) -> DataStreamWriter:
    """Build a writer that prints each batch's row count and first rows, untruncated.

    Spark's console sink would collect the whole batch, regardless of how many rows it shows.
    """

    def print_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            print(f"{title}, batch {batch_id.number}: {batch_df.count()} rows")
            batch_df.show(rows_per_batch, truncate=False)

    return for_each_batch(stream, print_batch)


class MessagePrinter(Consumer):
    """Prints raw message keys and values."""

    name = "tail"
    takes_messages = True

    def __init__(self, rows_per_batch: int = 5) -> None:
        self._rows_per_batch = rows_per_batch

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return _build_console_writer(
            message_text(messages), "messages", self._rows_per_batch
        )


class EventPrinter(Consumer):
    """Prints valid events."""

    name = "debug_events"

    def __init__(
        self, limits: Limits = DEFAULT_LIMITS, rows_per_batch: int = 20
    ) -> None:
        self._limits = limits
        self._rows_per_batch = rows_per_batch

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return _build_console_writer(
            filter_valid_events(events, limits=self._limits),
            "clean events",
            self._rows_per_batch,
        )


class KpiPrinter(Consumer):
    """Prints the latest KPI windows, including open ones. State grows without bound."""

    name = "debug_kpis"

    def __init__(
        self,
        limits: Limits = DEFAULT_LIMITS,
        window: str = "30 seconds",
        rows_per_batch: int = 20,
    ) -> None:
        self._limits = limits
        self._window = window
        self._rows_per_batch = rows_per_batch

    def writer(self, events: DataFrame) -> DataStreamWriter:
        kpis = with_hour_partitions(
            windowed_kpis(
                filter_valid_events(events, limits=self._limits), self._window
            )
        )
        sorted_kpis = kpis.orderBy(kpis.window_start.desc(), "device_id")
        return _build_console_writer(
            sorted_kpis, "KPI windows", self._rows_per_batch
        ).outputMode("complete")
