"""Kafka topic access using Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import EARLIEST, LATEST

# The connector's sentinel for the earliest retained offset in per-partition offset JSON.
_EARLIEST_OFFSET = -2
# Split partitions larger than this across tasks; the connector defaults to one task per partition.
MESSAGES_PER_TASK = 1_000_000


def kafka_rows_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """Implements ``Topic`` on Kafka. Delivery is at-least-once: a retried batch is sent again.

    ``partitions`` is required only to start from explicit offsets. ``options``, such as
    ``kafka.security.protocol``, are passed through to the connector and override the defaults.
    """

    spark: SparkSession
    servers: str
    name: str
    max_offsets_per_trigger: int | None = None
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def uri(self) -> str:
        """URI identifying the cluster and topic."""
        return f"kafka://{self.servers}/{self.name}"

    def read_options(self) -> dict[str, str]:
        """Return connector options for a batch read of all retained messages."""
        return self._subscription() | {
            "startingOffsets": EARLIEST,
            "endingOffsets": LATEST,
        }

    def stream_options(self, start: str | DataFrame) -> dict[str, str]:
        """Return connector options for a streaming read."""
        offsets = start if isinstance(start, str) else self._explicit_offsets(start)
        options = self._subscription() | {"startingOffsets": offsets}
        if self.max_offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options

    def write_options(self) -> dict[str, str]:
        """Return connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return kafka_rows_to_messages(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, checkpoint: str, start: str | DataFrame = EARLIEST) -> DataFrame:
        """Read messages as a stream. The connector prefers checkpointed offsets over ``start``."""
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(start)
        )
        return kafka_rows_to_messages(reader.load())

    def publish(self, records: DataFrame, delivery: str | None = None) -> None:
        """Publish a batch of records."""
        records.select("key", "value").write.save(
            format="kafka", **self.write_options()
        )

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes records to the topic."""
        writer = records.select("key", "value").writeStream
        return writer.format("kafka").options(**self.write_options())

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.options,
        }

    def _explicit_offsets(self, start_offsets: DataFrame) -> str:
        if self.partitions is None:
            raise ValueError(
                "the connector wants an offset for every partition; set `partitions`"
            )
        offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET)
        valid_offsets = start_offsets.filter(
            F.col("partition_id").between(0, self.partitions - 1)
        )
        offsets.update(valid_offsets.select("partition_id", "next_offset").collect())
        return json.dumps({self.name: offsets})
