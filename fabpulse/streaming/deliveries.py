"""Per-batch logging of the message counts and offsets delivered to a consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.operators.positions import get_partition_stats
from fabpulse.schemas import LONG, MESSAGE_METADATA_SCHEMA, schema
from fabpulse.storage.batch_log import BatchId, BatchLog
from fabpulse.streaming.branch import Consumer, for_each_batch

DELIVERY_SCHEMA = schema(
    partition_id=LONG, n_messages=LONG, first_offset=LONG, last_offset=LONG
)


class DeliveryLog(Consumer):
    """Logs each batch's message count and offset range per topic partition."""

    name = "deliveries"
    takes_messages = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.outputs = (path,)
        self._log = BatchLog(spark, path, DELIVERY_SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            messages.select(*MESSAGE_METADATA_SCHEMA.names), self._note
        )

    def read(self) -> DataFrame:
        """Return the message count and offset range per partition, across all batches."""
        return (
            self._log.read()
            .groupBy("partition_id")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )

    def batch_sizes(self) -> DataFrame:
        """Return ``n_messages`` for each non-empty batch."""
        return (
            self._log.read()
            .groupBy("run", "batch")
            .agg(F.sum("n_messages").alias("n_messages"))
        )

    def _note(self, messages: DataFrame, batch_id: BatchId) -> None:
        self._log.write(get_partition_stats(messages), batch_id)
