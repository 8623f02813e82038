"""Protocols that let jobs run unchanged on Kafka and file-backed topics."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import EARLIEST


class Source(Protocol):
    """A streaming source: a topic of raw messages or a table of parsed events."""

    @property
    def uri(self) -> str:
        """URI identifying the source in lineage records."""

    def stream(self, checkpoint: str, start: str | DataFrame = EARLIEST) -> DataFrame:
        """Return a streaming DataFrame for the consumer that uses ``checkpoint``.

        ``start`` is 'earliest', 'latest' or a DataFrame with ``schemas.OFFSET_SCHEMA``, and applies
        only when the checkpoint is new. Offsets that are no longer available are skipped.
        """


class Topic(Source, Protocol):
    """A topic that is read as ``schemas.MESSAGE_SCHEMA`` and written as ``key`` and ``value``."""

    def read(self) -> DataFrame:
        """Read all retained messages, from the earliest to the latest offsets."""

    def publish(self, records: DataFrame, delivery: str | None = None) -> None:
        """Publish a batch of records. Idempotent per ``delivery`` ID if the topic supports it."""

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes records to the topic."""
