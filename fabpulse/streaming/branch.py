"""The consumer base class, and runners that start and stop streaming queries as a group."""

from __future__ import annotations

import threading
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fabpulse.config import EARLIEST
from fabpulse.operators.events import parse_messages
from fabpulse.schemas import MESSAGE_METADATA_SCHEMA
from fabpulse.session import PARQUET_TIMESTAMP_CONF, session_defaults, session_settings
from fabpulse.sources.topic import Source
from fabpulse.storage.batch_log import BatchId
from fabpulse.streaming.tuning import get_query_defaults

_POLL_SECONDS = 0.5
# A query copies the session config on startup, so threads must not start queries concurrently.
_QUERY_START_LOCK = threading.Lock()

# "once" processes the backlog and exits, "following" runs continuously, "fed" runs batch by batch.
_RunMode = Literal["once", "following", "fed"]
_REPLAY_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}


class Consumer(ABC):
    """Defines the transformations and sink for an event stream, independently of the source."""

    name: ClassVar[str]
    # If True, the input is raw messages instead of unfiltered events with MESSAGE_METADATA_SCHEMA.
    takes_messages: ClassVar[bool] = False
    # Spark SQL settings required when the query starts.
    settings: ClassVar[Mapping[str, str]] = {}
    # Trigger interval when running continuously. None starts each batch as soon as possible.
    interval: str | None = None
    # Output datasets, recorded in the lineage log.
    outputs: Sequence[str] = ()

    def worth_parsing(self, messages: DataFrame) -> DataFrame:
        """Prefilter raw messages before parsing. Keeps all messages by default."""
        return messages

    @abstractmethod
    def writer(self, stream: DataFrame, /) -> DataStreamWriter:
        """Build the query's transformations and sink, without a trigger or checkpoint."""


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, BatchId], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to pass a batch ID that is unique across checkpoints."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id, batch_number))

    return stream.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True, eq=False)
class Branch:
    """A consumer attached to a source, with its own checkpoint."""

    consumer: Consumer
    source: Source
    checkpoint: str
    start: str | DataFrame = EARLIEST

    def input(self) -> DataFrame:
        """Return the source stream, parsing it if it is raw and the consumer expects events."""
        stream = self.source.stream(self.checkpoint, self.start)
        if self.consumer.takes_messages or "msg_value" not in stream.columns:
            return stream
        return parse_messages(
            self.consumer.worth_parsing(stream), *MESSAGE_METADATA_SCHEMA.names
        )


class Monitor(Protocol):
    """Receives query lifecycle callbacks during ``run``."""

    def observe(self, stream: DataFrame) -> DataFrame:
        """Attach observed metrics to a branch's input."""

    def started(self, branch: Branch, query: StreamingQuery) -> None:
        """Called after a branch's query starts."""

    def poll(self) -> None:
        """Called periodically while queries are running."""

    def ended(self, stopped: Sequence[StreamingQuery]) -> None:
        """Called after all queries terminate; ``stopped`` lists those the runner had to stop."""


def run(*branches: Branch, once: bool = True, monitor: Monitor | None = None) -> None:
    """Run the branches concurrently, stopping all of them as soon as one fails.

    With ``once``, each query processes the available data, writes any finalized windows and
    terminates. Otherwise the queries run continuously until one of them is stopped.
    """
    with _start_queries(branches, "once" if once else "following", monitor) as queries:
        _await_queries(queries, once, monitor)


@contextmanager
def batch_by_batch(
    *stages: Sequence[Branch], monitor: Monitor | None = None
) -> Iterator[Callable[[bool], None]]:
    """Yield a callback that processes all available data as one micro-batch, stage by stage.

    Queries stay active between calls, with no-data micro-batches disabled. The callback's argument
    marks the last batch. Only then are stateful queries restarted, because a no-data micro-batch
    is needed to emit the windows finalized by the last messages.
    """
    queries: list[StreamingQuery] = []

    def process_batch(is_last: bool) -> None:
        if is_last and (not queries or any(map(_has_state, queries))):
            stack.close()
            queries.clear()
            for stage in stages:
                run(*stage, monitor=monitor)
            return
        if not queries:
            branches = [branch for stage in stages for branch in stage]
            queries.extend(
                stack.enter_context(_start_queries(branches, "fed", monitor))
            )
        for query in queries:
            # The first call may return early if a source poll began before the new data arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        if monitor:
            monitor.poll()

    with ExitStack() as stack:
        yield process_batch


def _has_state(query: StreamingQuery) -> bool:
    return any(progress.stateOperators for progress in query.recentProgress)


@contextmanager
def _start_queries(
    branches: Sequence[Branch], pace: _RunMode, monitor: Monitor | None
) -> Iterator[list[StreamingQuery]]:
    streams = [branch.input() for branch in branches]
    queries: list[StreamingQuery] = []
    # Spark's file sink rereads this setting from the caller's session for every batch.
    with session_defaults(streams[0].sparkSession, PARQUET_TIMESTAMP_CONF):
        try:
            for branch, stream in zip(branches, streams):
                queries.append(
                    _start(branch, monitor.observe(stream) if monitor else stream, pace)
                )
                if monitor:
                    monitor.started(branch, queries[-1])
            yield queries
        finally:
            queries_to_stop = [query for query in queries if query.isActive]
            for query in queries_to_stop:
                query.stop()
            if monitor:
                monitor.ended(queries_to_stop)


def _start(branch: Branch, stream: DataFrame, pace: _RunMode) -> StreamingQuery:
    consumer = branch.consumer
    writer = (
        consumer.writer(stream)
        .option("checkpointLocation", branch.checkpoint)
        .queryName(f"{consumer.name}_{zlib.crc32(branch.checkpoint.encode()):08x}")
    )
    if pace == "once":
        writer = writer.trigger(availableNow=True)
    elif pace == "following" and consumer.interval:
        writer = writer.trigger(processingTime=consumer.interval)
    spark = stream.sparkSession
    with (
        _QUERY_START_LOCK,
        session_defaults(spark, get_query_defaults(spark, branch.checkpoint)),
        session_settings(
            spark, {**consumer.settings, **(_REPLAY_CONF if pace == "fed" else {})}
        ),
    ):
        return writer.start()


def _await_queries(
    queries: Sequence[StreamingQuery], once: bool, monitor: Monitor | None
) -> None:
    """Wait on ``queries``. Unlike ``awaitAnyTermination``, ignore the session's other queries."""
    active_queries = list(queries)
    while active_queries:
        active_queries[0].awaitTermination(_POLL_SECONDS)
        for query in [query for query in active_queries if not query.isActive]:
            query.awaitTermination()
            active_queries.remove(query)
            if not once:
                return
        if monitor:
            monitor.poll()
