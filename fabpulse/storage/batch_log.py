"""Idempotent per-batch output for streaming queries.

Spark reruns a micro-batch if a job stops between writing and committing it. Each batch therefore
has its own directory, ``run=<stream id>/batch=<number>``, and a retry replaces the previous
attempt instead of appending to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fabpulse.schemas import LONG, STRING, schema
from fabpulse.storage.files import FileSystemClient, OwnedFolder
from fabpulse.storage.workspace import read_folder

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch. Each new checkpoint starts a new ``run`` at batch number 0."""

    run: str
    number: int

    def __str__(self) -> str:
        return f"{self.run}-{self.number}"

    @property
    def folder(self) -> str:
        """The batch's partition directory, relative to the ``BatchLog`` root."""
        return f"run={self.run}/batch={self.number}"


class BatchLog:
    """A dataset with one partition directory per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.path = path
        self.columns = columns
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._format = file_format

    def write(self, df: DataFrame, batch: BatchId) -> None:
        """Write a batch's output, replacing any previous attempt."""
        self._write(df, batch)

    def adopt(self, staging_dir: str, batch: BatchId) -> None:
        """Replace a batch's output by moving ``staging_dir``, if it exists, into the log."""
        self._files.set_aside(self.path, batch.folder)
        if self._files.exists(staging_dir):
            self._files.move(staging_dir, f"{self.path}/{batch.folder}")
            self._files.write_new(f"{self.path}/{batch.folder}/{_COMPLETE_MARKER}")

    def _write(self, df: DataFrame, batch: BatchId) -> OwnedFolder:
        self._files.set_aside(self.path, batch.folder)
        batch_dir = OwnedFolder(self._files, f"{self.path}/{batch.folder}")
        df.select(*self.columns.names).write.save(
            batch_dir.path, self._format, mode="append"
        )
        self._files.write_new(f"{batch_dir.path}/{_COMPLETE_MARKER}")
        return batch_dir

    def read(self) -> DataFrame:
        """Read all batches, including the ``run`` and ``batch`` partition columns."""
        read_schema = schema(self.columns, run=STRING, batch=LONG)
        return read_folder(self._spark, self.path, read_schema, self._format)

    def read_batch(self, batch: BatchId) -> DataFrame:
        """Read a single batch, which must already have been written."""
        return self._spark.read.load(
            f"{self.path}/{batch.folder}", self._format, self.columns
        )

    def last_batch(self) -> BatchId | None:
        """Return the ID of the most recently completed batch, or None if there is none."""
        written_at = {}
        for run_dir in self._files.folders(self.path):
            batch_dirs = self._files.folders(f"{self.path}/{run_dir}")
            batch_numbers = (int(name.removeprefix("batch=")) for name in batch_dirs)
            for number in sorted(batch_numbers, reverse=True):
                batch = BatchId(run_dir.removeprefix("run="), number)
                marker = f"{self.path}/{batch.folder}/{_COMPLETE_MARKER}"
                if self._files.exists(marker):
                    written_at[batch] = self._files.modified(marker)
                    break
        return max(written_at, key=written_at.get, default=None)


class SnapshotLog(BatchLog):
    """A batch log in which each batch is a snapshot that supersedes the previous one.

    The previous snapshot is retained because a retried batch starts from it and a slow reader may
    still be using it. Older snapshots are deleted only if this process wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        super().__init__(spark, path, columns)
        self._made: dict[int, OwnedFolder] = {}

    def write(self, df: DataFrame, batch: BatchId) -> None:
        """Write a new snapshot."""
        self._made[batch.number] = self._write(df, batch)
        if expired_snapshot := self._made.pop(batch.number - 2, None):
            expired_snapshot.remove()
