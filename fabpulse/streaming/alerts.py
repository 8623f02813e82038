"""Consumers that publish alerts to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.operators.events import (
    alert_records,
    parse_messages,
    prefilter_alert_messages,
)
from fabpulse.operators.positions import get_end_offsets
from fabpulse.schemas import COMMITTED_OFFSET_SCHEMA, MESSAGE_ID_COLUMNS
from fabpulse.sources.topic import Topic
from fabpulse.storage.batch_log import BatchId, BatchLog
from fabpulse.streaming.branch import Consumer, for_each_batch


class AlertPublisher(Consumer):
    """Publishes valid events with high temperature or vibration as JSON, keyed by device."""

    name = "alerts"

    def __init__(self, topic: Topic, limits: Limits = DEFAULT_LIMITS) -> None:
        self.outputs = (topic.uri,)
        self._topic = topic
        self._limits = limits

    def worth_parsing(self, messages: DataFrame) -> DataFrame:
        return prefilter_alert_messages(messages, self._limits)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return self._topic.sink(self._records(events))

    def _records(self, events: DataFrame) -> DataFrame:
        return alert_records(events, *MESSAGE_ID_COLUMNS, limits=self._limits)


class CommittingAlertPublisher(AlertPublisher):
    """Publishes alerts and commits offsets after each batch, for lag reports and replacement jobs.

    Spark stores offsets only in its checkpoint. Commits are numbered from ``first_batch_id``, so
    they can continue an earlier job's commit log.
    """

    # Each batch is read twice, and the second pass only needs offsets, so it can skip parsing.
    takes_messages = True

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        commits_path: str,
        first_batch_id: int = 0,
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        super().__init__(topic, limits)
        self.outputs = (topic.uri, commits_path)
        self._commits = BatchLog(spark, commits_path, COMMITTED_OFFSET_SCHEMA)
        self._first_batch_id = first_batch_id

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return for_each_batch(messages, self._publish_and_commit)

    def commits(self) -> DataFrame:
        """Return each batch's committed offsets, for the partitions in which it had messages."""
        return self._commits.read().select(*COMMITTED_OFFSET_SCHEMA.names)

    def _publish_and_commit(self, messages: DataFrame, batch: BatchId) -> None:
        records = self._records(
            parse_messages(self.worth_parsing(messages), *MESSAGE_ID_COLUMNS)
        )
        self._topic.publish(records, delivery=str(batch))
        batch_id = F.lit(self._first_batch_id + batch.number).cast("long")
        metadata_cols = {"consumer": F.lit(self.name), "batch_id": batch_id}
        self._commits.write(get_end_offsets(messages).withColumns(metadata_cols), batch)
