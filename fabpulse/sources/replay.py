"""Replay recorded messages to streaming queries with controlled micro-batch boundaries.

A file stream reads all pending files at once. To control batch boundaries, messages are staged once
in a directory per batch, and the directories are moved into a topic one at a time. A running query
sees complete batches only if directory renames are atomic, as on HDFS but not on object stores.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import EARLIEST
from fabpulse.functions.numbers import floor_div
from fabpulse.functions.times import period_index
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.positions import get_end_offsets, unread, with_capped_batches
from fabpulse.session import session_defaults
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.storage.files import FileSystemClient

# Runs queries until they catch up with the topic. The argument is True if no batches are pending.
ConsumeCallback = Callable[[bool], None]

_READY_MARKER = "_READY"

# A batch may be a single file. Small row groups and splits let all cores parse it in parallel.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.enable.dictionary#msg_value": False,
}
_SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "128k"}


def with_period_batches(messages: DataFrame, period: timedelta) -> DataFrame:
    """Add a ``batch`` column that buckets arrival times into epoch-aligned periods."""
    return messages.withColumn("batch", period_index("broker_ts", period))


def with_batches_split_at(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a ``batch`` column: 0 for messages that arrived before ``cutoff``, 1 for the rest."""
    return messages.withColumn(
        "batch", (F.col("broker_ts") >= F.lit(cutoff)).cast("long")
    )


def with_even_batches(messages: DataFrame, n_batches: int) -> DataFrame:
    """Add a ``batch`` column that splits the arrival time range into ``n_batches`` equal spans."""
    arrival = F.unix_micros("broker_ts")
    first, last = (
        bound or 0 for bound in messages.agg(F.min(arrival), F.max(arrival)).first()
    )
    return messages.withColumn(
        "batch", floor_div(arrival - first, (last - first) // n_batches + 1)
    )


class Replay:
    """A queue of batches staged for ``topic``, persisted in ``work_dir`` across restarts."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.topic = FolderTopic(spark, f"{work_dir}/topic").create()
        self._spark = spark
        self._queue = f"{work_dir}/queue"
        self._files = FileSystemClient(spark)

    def enqueue(self, messages: DataFrame) -> Replay:
        """Append messages to the queue, ordered by their ``batch`` column."""
        load_dir = f"{self._queue}/{len(self._files.folders(self._queue)):09d}"
        messages.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy("batch").parquet(
            load_dir
        )
        self._files.write_new(f"{load_dir}/{_READY_MARKER}")
        return self

    def deliver(self, consume: ConsumeCallback) -> None:
        """Move pending batches into the topic one at a time, calling ``consume`` after each."""
        pending_batches = sorted(
            (load_id, int(name.removeprefix("batch=")))
            for load_id in self._files.folders(self._queue)
            if self._files.exists(f"{self._queue}/{load_id}/{_READY_MARKER}")
            for name in self._files.folders(f"{self._queue}/{load_id}")
            if name.startswith("batch=")
        )
        with session_defaults(self._spark, _SMALL_SPLIT_CONF):
            for load_id, batch in pending_batches:
                target = f"{self.topic.uri}/delivery-{load_id}-{batch}"
                self._files.move(f"{self._queue}/{load_id}/batch={batch}", target)
                consume((load_id, batch) == pending_batches[-1])


class Throttle:
    """Limits messages per batch for a file-backed topic. Kafka uses ``maxOffsetsPerTrigger``.

    Files cannot be partially consumed, so the backlog is split into batches under ``work_dir`` and
    consumers read ``topic`` instead of the source. ``start`` applies only when ``work_dir`` is new.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: FolderTopic,
        work_dir: str,
        cap: int,
        start: str = EARLIEST,
    ) -> None:
        self._replay = Replay(spark, work_dir)
        self.topic = self._replay.topic
        self._source = source
        self._folder = work_dir
        self._cap = cap
        self._start = start

    def catch_up(self, consume: ConsumeCallback) -> None:
        """Finish any batches left by an earlier call, then process newly arrived messages."""
        if self.topic.size():
            consume(True)
        self._replay.deliver(consume)
        backlog = self._source.skip_to_start(
            self._source.read(), self._folder, self._start
        )
        if self.topic.size():
            backlog = unread(
                backlog, LookupTable.of(get_end_offsets(self.topic.read()))
            )
        self._replay.enqueue(with_capped_batches(backlog, self._cap)).deliver(consume)
