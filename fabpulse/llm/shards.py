"""Sharded document storage that lets operators shuffle intermediate results instead of text.

A shard is a size-bounded sequence of consecutive rows. Shards are written once, as a bucketed table
in the shared directory. Every later pass sees the same rows with the same IDs, even after an
executor failure, and Spark can group or cogroup them by shard without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabpulse.llm.arrays import BATCH_BYTES, ROW_BYTES, rebatch_by_size
from fabpulse.llm.columns import to_valid_utf8
from fabpulse.storage.workspace import make_unique_path

SHARD_BYTES_SETTING = "spark.fabpulse.shardBytes"
# A row ID packs the input partition ID, the shard index within it, and the offset in the shard.
_SHARD_BITS, _PLACE_BITS = 17, 22
_SHARDS_PER_BUCKET = 4

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Shards:
    """Materialized rows, each with a ``shard`` ID and a unique ``row`` ID in input order."""

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Shards:
        """Write documents to shards, renaming their columns with ``internal_column_names``."""
        renamed = docs.toDF(*internal_column_names(docs)).withColumn(
            "text", to_valid_utf8()
        )
        return cls.derived(renamed, iter, renamed.schema, "text")

    @classmethod
    def derived(
        cls,
        source: DataFrame,
        transform: Callable[[Batches], Batches],
        schema: StructType,
        size_col: str,
    ) -> Shards:
        """Apply ``transform`` to each partition and write shards sized by ``size_col``."""
        spark = source.sparkSession
        max_bytes = _shard_bytes(spark)
        with_ids = source.mapInArrow(
            lambda batches: _assign_shard_and_row_ids(
                rebatch_by_size(transform(batches), size_col, max_bytes)
            ),
            StructType(list(schema)).add("shard", "long").add("row", "long"),
        )
        return cls(_write_bucketed(with_ids, "shard"))

    def bucket_count(self) -> int:
        """Return a hash bucket count that gives each bucket a few shards' worth of keys."""
        num_shards = self.rows.filter(
            F.col("row") == F.shiftleft("shard", _PLACE_BITS)
        ).count()
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            1, min(2 * num_shards, parallelism), num_shards // _SHARDS_PER_BUCKET
        )

    def map(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each shard, with its rows sorted by row ID."""
        grouped = self.rows.groupBy("shard")
        return grouped.applyInArrow(lambda rows: func(rows.sort_by("row")), schema)

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the messages whose ``recipient`` is that shard."""
        cogrouped = self.rows.groupBy("shard").cogroup(messages_df.groupBy("recipient"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(rows.sort_by("row"), messages), schema
        )

    def select(self, *columns: Column | str) -> Shards:
        """Select the given columns, keeping the shard and row IDs."""
        return Shards(self.rows.select(*columns, "shard", "row"))


def internal_column_names(docs: DataFrame) -> list[str]:
    """Return aliases for the document columns that cannot collide with an operator's columns."""
    names = (name.lower() for name in docs.columns)
    return [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(names)
    ]


def row_to_shard(row_id_col: str) -> Column:
    """Extract the shard ID from a row ID."""
    return F.shiftright(row_id_col, _PLACE_BITS)


def _shard_bytes(spark: SparkSession) -> int:
    max_bytes = int(spark.conf.get(SHARD_BYTES_SETTING, str(BATCH_BYTES)))
    if not 0 < max_bytes <= ROW_BYTES << _PLACE_BITS:
        raise ValueError(
            f"{SHARD_BYTES_SETTING} must be from 1 to {ROW_BYTES << _PLACE_BITS}"
        )
    return max_bytes


def _assign_shard_and_row_ids(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    for shard_index, table in enumerate(tables):
        if shard_index >> _SHARD_BITS:
            raise ValueError(
                f"a partition has too many shards; raise {SHARD_BYTES_SETTING}"
            )
        shard_id = TaskContext.get().partitionId() << _SHARD_BITS | shard_index
        table = table.append_column("shard", [np.full(len(table), shard_id)])
        row_ids = (shard_id << _PLACE_BITS) + np.arange(len(table))
        yield from table.append_column("row", [row_ids]).to_batches()


def _write_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Write ``df`` as a bucketed table and read it back.

    Bucketing metadata requires a catalog, so the table is registered until it has been resolved.
    """
    spark = df.sparkSession
    table_name = f"fabpulse_shards_{uuid.uuid4().hex}"
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    writer = df.write.bucketBy(num_buckets, bucket_col).option("compression", "zstd")
    writer.saveAsTable(table_name, "parquet", path=make_unique_path(spark, "shards"))
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
