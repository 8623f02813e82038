"""A topic backed by Parquet files, for archived topics, replays and tests."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import EARLIEST, FOLDER_PARTITIONS, LATEST
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.positions import get_end_offsets, unread
from fabpulse.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, OFFSET_SCHEMA
from fabpulse.storage.files import FileSystemClient

_FIXED_MARKER = "_FIXED"


class FolderTopic:
    """Implements ``Topic`` on a Parquet file, or on a directory to which files are added.

    ``as_of`` resolves 'latest' to the end offsets at that time, to replay an archived topic as a
    consumer saw it then. Published records are hashed by key into ``partitions`` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: datetime | None = None,
        partitions: int = FOLDER_PARTITIONS,
    ) -> None:
        self.uri = path.rstrip("/")
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._as_of = as_of
        self._partitions = partitions

    def create(self) -> FolderTopic:
        """Create the topic directory so that it can be read while still empty."""
        self._files.make_folder(self.uri)
        return self

    def size(self) -> int:
        """Return the topic's storage size in bytes."""
        return self._files.size(self.uri)

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.uri, recursiveFileLookup=True
        )

    def stream(self, checkpoint: str, start: str | DataFrame = EARLIEST) -> DataFrame:
        """Read messages as a stream. Each micro-batch includes all files pending when it starts."""
        path = self.uri
        if self._files.is_file(path):
            # The file stream source accepts a directory or a glob, but not a single file.
            parent_dir, separator, filename = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        messages = self._spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
        return self.skip_to_start(messages, checkpoint, start)

    def skip_to_start(
        self, messages: DataFrame, checkpoint: str, start: str | DataFrame
    ) -> DataFrame:
        """Filter out messages before the starting offsets first recorded for ``checkpoint``."""
        start_dir = self._starting_point(f"{checkpoint}/start", start)
        offsets_path = f"{start_dir}/positions"
        if not self._files.exists(offsets_path):
            return messages
        start_offsets = self._spark.read.schema(OFFSET_SCHEMA).parquet(offsets_path)
        return unread(
            messages, LookupTable(start_offsets, self._files.size(offsets_path))
        )

    def _starting_point(self, root: str, start: str | DataFrame) -> str:
        """Return the starting offsets directory, persisting ``start`` if none is committed yet."""
        for attempt in self._files.folders(root):
            if self._files.exists(f"{root}/{attempt}/{_FIXED_MARKER}"):
                return f"{root}/{attempt}"
        start_dir = f"{root}/{uuid.uuid4().hex}"
        if isinstance(start, DataFrame):
            start.select(*OFFSET_SCHEMA.names).write.parquet(f"{start_dir}/positions")
        elif start == LATEST:
            get_end_offsets(self.read(), self._as_of).write.parquet(
                f"{start_dir}/positions"
            )
        elif start != EARLIEST:
            raise ValueError(f"cannot start from {start!r}")
        self._files.write_new(f"{start_dir}/{_FIXED_MARKER}")
        return start_dir

    def publish(self, records: DataFrame, delivery: str | None = None) -> None:
        """Append records, replacing any earlier attempt with the same ``delivery`` ID.

        Records derived from a message keep its partition and offset. Others are hash-partitioned
        by key, or by offset if the key is null. Their offsets increase in row order from the
        topic's end offset and may have gaps. This avoids a shuffle and lets a hot key be written
        in parallel by all tasks that hold it.
        """
        if "msg_offset" not in records.columns:
            offset = F.monotonically_increasing_id() + self._end_offset()
            hash_key = F.coalesce(
                F.col("key").cast("string"), F.col("msg_offset").cast("string")
            )
            partition = F.pmod(F.xxhash64(hash_key), F.lit(self._partitions))
            records = records.withColumn("msg_offset", offset).withColumn(
                "partition_id", partition
            )
        delivery_dir = f"delivery-{delivery or uuid.uuid4().hex}"
        self._files.set_aside(self.uri, delivery_dir)
        _records_to_messages(records).write.parquet(f"{self.uri}/{delivery_dir}")

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer for records that have a source partition and offset."""
        return (
            _records_to_messages(records)
            .writeStream.format("parquet")
            .option("path", self.uri)
        )

    def _end_offset(self) -> int:
        if not self._files.exists(self.uri):
            return 0
        return self.read().agg(F.max("msg_offset") + 1).first()[0] or 0


def _records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("key").cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
        *MESSAGE_ID_COLUMNS,
        F.current_timestamp().alias("broker_ts"),
    )
