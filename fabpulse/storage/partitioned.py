"""Plain partitioned Parquet tables with append, partition overwrite and merge support."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabpulse.schemas import HOUR_PARTITION_SCHEMA
from fabpulse.session import PARQUET_TIMESTAMP_CONF, session_defaults
from fabpulse.storage.files import FileSystemClient, OwnedFolder, PublishedFolder
from fabpulse.storage.workspace import cached, create_empty_df, read_folder

# Maximum number of partitions to read by explicit path. Above this, listing the table is cheaper.
MAX_NAMED_PARTITIONS = 1000

# Staging marker files: all new rows are written (_READY); old partitions are archived (_CLEARED).
_READY = "_READY"
_CLEARED = "_CLEARED"

# Opening a file costs more than writing its rows, so stop AQE from coalescing small writes.
_KEEP_WRITERS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class PartitionedTable:
    """A partitioned Parquet table readable by any Spark job. Assumes one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition_by: Sequence[str] = tuple(HOUR_PARTITION_SCHEMA.names),
    ) -> None:
        self.path = path
        self.columns = columns
        self.partition_by = list(partition_by)
        self._spark = spark
        self._files = FileSystemClient(spark)
        # Streams rewrite the same partitions repeatedly, so versions written here are not archived.
        self._own: dict[str, PublishedFolder] = {}

    def read(self) -> DataFrame:
        """Return all rows. Filters on the partition columns benefit from partition pruning.

        A fully staged change counts as committed even if its swap was interrupted. If a writer moves
        the listed files before they are read, the read fails rather than returning partial data.
        """
        while True:
            pending = self._unfinished()
            staged_dfs = [
                read_folder(self._spark, staging_path, self.columns)
                for staging_path in pending
            ]
            df = read_folder(self._spark, self.path, self.columns)
            if self._unfinished() == pending:
                break
        path_segments = (
            F.concat(F.lit(f"{name}="), name) for name in self.partition_by
        )
        partition_path = F.concat_ws("/", *path_segments)
        for staging_path, staged_df in zip(pending, staged_dfs):
            if not pending[staging_path]:
                df = df.filter(~partition_path.isin(self._partitions_in(staging_path)))
            df = df.union(staged_df)
        return df

    def is_empty(self) -> bool:
        """Return whether the table has no partitions."""
        return not self._files.folders(self.path)

    def is_streamed(self) -> bool:
        """Whether a streaming file sink keeps a log of the table's files."""
        return self._files.exists(f"{self.path}/_spark_metadata")

    def partitions(self) -> list[str]:
        """Return the sorted relative partition paths, such as ``date=2026-03-08/hour=07``."""
        roots = (self.path, *self._unfinished())
        return sorted(
            {partition for root in roots for partition in self._partitions_in(root)}
        )

    def has_partition(self, partition: str) -> bool:
        """Return whether the partition directory exists."""
        return self._files.exists(f"{self.path}/{partition}")

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read ``partitions``, skipping missing ones. Intended for the table's writer."""
        paths = [
            f"{self.path}/{partition}"
            for partition in partitions
            if self.has_partition(partition)
        ]
        if not paths:
            return create_empty_df(self._spark, self.columns)
        reader = self._spark.read.schema(self.columns).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` belong to. Intended for the table's writer."""
        partitions_df = rows.select(*self.partition_by).distinct()
        partition_values = partitions_df.take(MAX_NAMED_PARTITIONS + 1)
        if len(partition_values) > MAX_NAMED_PARTITIONS:
            return (
                self.read()
                .join(partitions_df, self.partition_by, "semi")
                .select(*self.columns.names)
            )
        return self.read_partitions(
            "/".join(f"{name}={row[name]}" for name in self.partition_by)
            for row in partition_values
        )

    def file_counts(self, *extra_aggs: Column) -> DataFrame:
        """Return ``n_files``, ``n_rows`` and any ``extra_aggs`` for each partition."""
        with_file_df = self.read().withColumn("_file", F.input_file_name())
        return with_file_df.groupBy(*self.partition_by).agg(
            F.count_distinct("_file").alias("n_files"),
            F.count("*").alias("n_rows"),
            *extra_aggs,
        )

    def balanced(self, rows: DataFrame, n_writers: int = 1) -> DataFrame:
        """Rebalance ``rows`` to ``n_writers`` tasks per partition; AQE splits large ones further."""
        salt = (
            F.pmod(F.hash(*rows.columns), F.lit(n_writers))
            if n_writers > 1
            else F.lit(0)
        )
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            # Spark ignores the rebalance hint without AQE, e.g. in stateful streaming micro-batches.
            return rows.repartition(*self.partition_by, salt)
        return rows.withColumn("_writer", salt).hint(
            "rebalance", *self.partition_by, "_writer"
        )

    def append(self, rows: DataFrame, n_writers: int = 1) -> None:
        """Append ``rows`` to their partitions."""
        self._check_writable()
        self._write(self.balanced(rows, n_writers), self.path)

    def append_new(self, rows: DataFrame, n_writers: int = 1) -> None:
        """Append rows not already in the table, using null-safe equality. Expects distinct ``rows``."""
        join_conditions = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
            for name in rows.columns
        ]
        with self._counterpart(rows) as existing_df:
            self.append(
                rows.alias("new").join(
                    existing_df.alias("old"), join_conditions, "anti"
                ),
                n_writers,
            )

    def replace_partitions(
        self,
        rows: DataFrame,
        change_id: str | None = None,
        partitions_to_clear: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions in ``rows`` and empty any others in ``partitions_to_clear``.

        ``rows`` may be read from this table. As with Spark's own overwrite, they are fully staged
        before any partition is modified, but here ``finish_interrupted`` can also complete a swap
        after a crash. Each task of ``rows`` writes its own files.
        """
        self._check_writable()
        change_id = change_id or uuid.uuid4().hex
        staging_dir = OwnedFolder(
            self._files, f"{self.path}/_staged/{change_id}@{uuid.uuid4().hex}"
        )
        self._write(rows, staging_dir.path)
        for cleared_partition in partitions_to_clear:
            self._files.make_folder(f"{staging_dir.path}/{cleared_partition}")
        self._files.write_new(f"{staging_dir.path}/{_READY}")
        partitions = self._partitions_in(staging_dir.path)
        for partition in partitions:
            if superseded := self._own.get(partition):
                superseded.remove_if_untouched()
            self._own[partition] = staging_dir.track(
                partition, f"{self.path}/{partition}"
            )
        self._swap_in(staging_dir.path, partitions, change_id)
        staging_dir.remove()

    def merge(
        self,
        change_id: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Overwrite the partitions in ``rows`` with ``merge_fn(existing_df, rows)``.

        Idempotent: skips the merge and returns False if ``change_id`` was already applied.
        """
        if self.has_seen(change_id):
            return False
        with self._counterpart(rows) as existing_df:
            self.replace_partitions(
                self.balanced(merge_fn(existing_df, rows)), change_id
            )
        return True

    def has_seen(self, change_id: str) -> bool:
        """Complete any interrupted swaps, then return whether ``change_id`` has been applied."""
        self.finish_interrupted()
        return self._is_applied(change_id)

    def finish_interrupted(self) -> None:
        """Complete changes that were staged but not swapped in. Every writer must call this first."""
        for staging_path in self._unfinished():
            self._swap_in(
                staging_path,
                self._partitions_in(staging_path),
                _parse_change_id(staging_path),
            )

    def _unfinished(self) -> dict[str, bool]:
        """Map each pending change's staging path to whether the old partitions were cleared."""
        root = f"{self.path}/_staged"
        return {
            staging_path: self._files.exists(f"{staging_path}/{_CLEARED}")
            for staging_path in (f"{root}/{name}" for name in self._files.folders(root))
            if self._files.exists(f"{staging_path}/{_READY}")
            and not self._is_applied(_parse_change_id(staging_path))
        }

    @contextmanager
    def _counterpart(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield existing data in the partitions of ``rows``, caching ``rows`` if the table has any."""
        if self.is_empty():
            yield create_empty_df(self._spark, self.columns)
        else:
            with cached(rows):
                yield self.read_partitions_of(rows)

    def _is_applied(self, change_id: str) -> bool:
        return self._files.exists(f"{self.path}/_applied/{change_id}")

    def _partitions_in(self, root: str) -> list[str]:
        return self._files.folders(root, depth=len(self.partition_by))

    def _swap_in(
        self, staging_path: str, partitions: list[str], change_id: str
    ) -> None:
        if not self._files.exists(f"{staging_path}/{_CLEARED}"):
            self._files.set_aside(self.path, *partitions)
            self._files.write_new(f"{staging_path}/{_CLEARED}")
        self._files.move_all(staging_path, self.path, partitions)
        self._files.write_new(f"{self.path}/_applied/{change_id}")

    def _check_writable(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"{self.path} belongs to a streaming file sink, whose log would not show the "
                "change; compact it into another folder and change that one"
            )

    def _write(self, rows: DataFrame, path: str) -> None:
        with session_defaults(
            rows.sparkSession, _KEEP_WRITERS | PARQUET_TIMESTAMP_CONF
        ):
            rows.select(*self.columns.names).write.parquet(
                path, "append", self.partition_by
            )


def _parse_change_id(staging_path: str) -> str:
    return staging_path.rpartition("/")[2].rpartition("@")[0]
