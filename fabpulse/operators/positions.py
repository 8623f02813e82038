"""Consumer offsets in a topic: committed positions, unread messages and batch boundaries."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import count_at_most, floor_div
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import with_running_totals
from fabpulse.schemas import MESSAGE_METADATA_SCHEMA
from fabpulse.storage.workspace import materialize

# Split each partition's share of a batch into this many offset ranges, subject to the size limit.
_OFFSET_RANGES_PER_BATCH = 64
_MAX_OFFSET_RANGE_SIZE = 2**16
_PROGRESS_BLOCKS = 2**12
_OFFSET_RANGE_KEYS = ["partition_id", "stretch"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the ``next_offset`` of the latest batch for each consumer and partition."""
    return commits.groupBy("consumer", "partition_id").agg(
        F.max_by("next_offset", "batch_id").alias("next_offset")
    )


def get_end_offsets(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each partition's exclusive end offset, either now or just before ``as_of``."""
    if as_of is not None:
        messages = messages.filter(F.col("broker_ts") < F.lit(as_of))
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_partition_stats(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last offsets, and oldest arrival time per partition."""
    return messages.groupBy("partition_id").agg(
        F.count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_ts").alias("oldest"),
    )


def unread(messages: DataFrame, offsets: LookupTable) -> DataFrame:
    """Return each partition's messages from ``next_offset`` onward, or all if it has no offset."""
    next_offset = F.col("next_offset")
    return (
        offsets.join(messages, ["partition_id"], "left")
        .filter(next_offset.isNull() | (F.col("msg_offset") >= next_offset))
        .select(*messages.columns)
    )


def with_capped_batches(messages: DataFrame, batch_size: int) -> DataFrame:
    """Add a zero-based ``batch`` number. Every batch but the last has ``batch_size`` messages.

    As with Kafka's batch size limit, all partitions advance by the same fraction of their offsets.
    Reading them sequentially would move the watermark past events in the remaining partitions.
    Batch boundaries depend only on partitions and offsets, so payloads are read just once.
    """
    batch_starts = (
        _assign_batch_numbers(
            messages.select(*MESSAGE_METADATA_SCHEMA.names), batch_size
        )
        .groupBy("partition_id", "batch")
        .agg(F.min("msg_offset").alias("start"))
        .groupBy("partition_id")
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("start", "batch")
            )
        )
    )
    batch = F.element_at("batch", count_at_most(F.col("start"), F.col("msg_offset")))
    joined = LookupTable.of(batch_starts).join(messages, ["partition_id"])
    return joined.select(*messages.columns, batch.alias("batch"))


def _assign_batch_numbers(messages: DataFrame, batch_size: int) -> DataFrame:
    """Assign a ``batch`` number to each message ID.

    Messages are grouped into offset ranges, and only ranges that span a batch boundary are sorted.
    """
    partition_stats = LookupTable.of(get_partition_stats(messages).drop("oldest"))
    n_batches = math.ceil(
        (partition_stats.rows.agg(F.sum("n_messages")).first()[0] or 1) / batch_size
    )
    range_size = F.ceil(F.col("n_messages") / (n_batches * _OFFSET_RANGES_PER_BATCH))
    offset = F.col("msg_offset")
    first_offset = F.col("first_offset")
    bucketed = (
        partition_stats.join(messages, ["partition_id"])
        .withColumn(
            "stretch",
            offset - F.pmod(offset, F.least(range_size, F.lit(_MAX_OFFSET_RANGE_SIZE))),
        )
        .withColumn(
            "progress",
            (F.col("stretch") - first_offset)
            / (F.col("last_offset") - first_offset + 1.0),
        )
    )
    offset_ranges = bucketed.groupBy("progress", *_OFFSET_RANGE_KEYS).count()
    queued = bucketed.drop("progress").join(
        materialize(_queue(offset_ranges)), _OFFSET_RANGE_KEYS
    )

    n_preceding = F.col("ahead")
    spans_batches = floor_div(n_preceding, batch_size) < floor_div(
        n_preceding + F.col("count") - 1, batch_size
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(*_OFFSET_RANGE_KEYS).orderBy(offset)) - 1
    )
    single_batch = queued.filter(~spans_batches).withColumn(
        "batch", floor_div(n_preceding, batch_size)
    )
    multi_batch = queued.filter(spans_batches).withColumn(
        "batch", floor_div(n_preceding + index_in_range, batch_size)
    )
    return single_batch.unionByName(multi_batch).select(*messages.columns, "batch")


def _queue(offset_ranges: DataFrame) -> DataFrame:
    """Count the messages preceding each offset range, ordered by ``progress`` in its partition."""
    with_sort_key = offset_ranges.withColumn(
        "place", F.struct("progress", *_OFFSET_RANGE_KEYS)
    )
    block = F.floor(F.col("progress") * _PROGRESS_BLOCKS)
    running_totals = with_running_totals(with_sort_key, [], "place", block, ["count"])
    n_preceding = F.col("running_count") - F.col("count")
    return running_totals.select(
        *_OFFSET_RANGE_KEYS, "count", n_preceding.alias("ahead")
    )
