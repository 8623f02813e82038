"""Topic health metrics: throughput, key distribution, offset gaps and consumer lag."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div
from fabpulse.functions.text import decode_utf8
from fabpulse.functions.times import HOUR, MINUTE, period_start
from fabpulse.operators.events import filter_not_null
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import with_neighbours
from fabpulse.operators.positions import get_committed_offsets, get_partition_stats
from fabpulse.schemas import MESSAGE_METADATA_SCHEMA
from fabpulse.storage.workspace import materialize

OFFSETS_PER_BLOCK = 2**18


def compute_throughput(messages: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Count messages and bytes per partition and period, with each partition's message share."""
    key_bytes, value_bytes = (
        F.coalesce(F.length(c), F.lit(0)) for c in ("msg_key", "msg_value")
    )
    period_total = F.sum("n_messages").over(Window.partitionBy("minute_start"))
    return (
        messages.groupBy(
            "partition_id", period_start("broker_ts", period).alias("minute_start")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(key_bytes + value_bytes).alias("n_bytes"),
            F.count_if(F.col("msg_key").isNull()).alias("n_keyless"),
        )
        .withColumn("share", F.col("n_messages") / period_total)
    )


def find_hot_keys(messages: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find keys that account for at least ``1 / share_denominator`` of an hour's keyed messages.

    Partial aggregation limits the shuffle to one row per task, hour and key regardless of skew.
    This costs about as much as a sketch and gives exact counts.
    """
    counts = (
        filter_not_null(messages, "msg_key")
        .groupBy(period_start("broker_ts", HOUR).alias("hour_start"), "msg_key")
        .agg(F.count("*").alias("est_messages"))
    )
    totals = counts.groupBy("hour_start").agg(F.sum("est_messages").alias("n_keyed"))
    # At most share_denominator keys can qualify. Spark applies this rank limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("est_messages"))
    )
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= share_denominator)
        .join(totals, "hour_start")
        .filter(F.col("est_messages") * share_denominator >= F.col("n_keyed"))
        .select("hour_start", decode_utf8("msg_key").alias("key"), "est_messages")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each partition, with the broker timestamps before and after each gap.

    Gaps are rare, so each contiguous run of offsets in a record batch is collapsed to one row
    during the scan. Only the runs are shuffled and sorted.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by(
                [("partition_id", "ascending"), ("msg_offset", "ascending")]
            )
            is_boundary = (np.diff(batch["partition_id"]) != 0) | (
                np.diff(batch["msg_offset"]) != 1
            )
            run_starts, run_ends = batch.filter(np.r_[True, is_boundary]), batch.filter(
                np.r_[is_boundary, True]
            )
            bounds = [
                rows[name]
                for name in ("msg_offset", "broker_ts")
                for rows in (run_starts, run_ends)
            ]
            names = ["partition_id", "first", "last", "first_ts", "last_ts"]
            yield pa.record_batch([run_starts["partition_id"], *bounds], names)

    run_schema = "partition_id long, first long, last long, first_ts timestamp, last_ts timestamp"
    contiguous_runs = materialize(
        messages.select(*MESSAGE_METADATA_SCHEMA.names).mapInArrow(
            find_runs, run_schema
        )
    )
    block = floor_div(F.col("first"), OFFSETS_PER_BLOCK)
    runs = with_neighbours(
        contiguous_runs, ["partition_id"], "first", block, ["first", "first_ts"]
    )
    offset_before = F.col("last")
    offset_after = F.col("next.first")
    return runs.filter(offset_after > offset_before + 1).select(
        "partition_id",
        (offset_before + 1).alias("first_missing"),
        (offset_after - 1).alias("last_missing"),
        (offset_after - offset_before - 1).alias("n_missing"),
        F.col("last_ts").alias("before_ts"),
        F.col("next.first_ts").alias("after_ts"),
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the backlog and the messages that expired unread, per consumer and partition."""
    committed_offsets = LookupTable.of(get_committed_offsets(commits))
    backlog = (
        committed_offsets.join(
            messages.select(*MESSAGE_METADATA_SCHEMA.names), ["partition_id"]
        )
        .filter(F.col("msg_offset") >= F.col("next_offset"))
        .groupBy("consumer", "partition_id")
        .agg(F.count("*").alias("n_unread"), F.min("broker_ts").alias("oldest_unread"))
    )
    consumers = committed_offsets.rows.agg(F.collect_set("consumer")).scalar()
    has_no_commit = F.col("next_offset").isNull()
    n_unread = F.when(has_no_commit, F.col("n_messages")).otherwise(
        F.coalesce("n_unread", F.lit(0))
    )
    oldest_unread = F.when(has_no_commit, F.col("oldest")).otherwise(
        F.col("oldest_unread")
    )
    return (
        get_partition_stats(messages)
        .withColumn("consumers", consumers)
        .withColumn("consumer", F.explode("consumers"))
        .join(committed_offsets.rows, ["consumer", "partition_id"], "left")
        .join(backlog, ["consumer", "partition_id"], "left")
        .select(
            "consumer",
            "partition_id",
            "next_offset",
            (F.col("last_offset") + 1).alias("end_offset"),
            n_unread.alias("n_unread"),
            oldest_unread.alias("oldest_unread"),
            F.greatest(F.col("first_offset") - F.col("next_offset"), F.lit(0)).alias(
                "n_aged_out"
            ),
        )
    )


def audit_key_partitioning(events: DataFrame) -> DataFrame:
    """Summarize how each device's messages are keyed and distributed across partitions.

    A topic guarantees ordering only within a partition, so a ``main_share`` below 1 means that
    consumers may see the device's events out of order.
    """
    key = F.col("msg_key")
    counts = {
        "n_messages": F.count("*"),
        "n_keyless": F.count_if(key.isNull()),
        "n_foreign_key": F.count_if(key != F.col("device_id").cast("binary")),
    }
    return (
        filter_not_null(events, "device_id")
        .groupBy("device_id", "partition_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("device_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("*").alias("n_partitions"),
            (F.max("n_messages") / F.sum("n_messages")).alias("main_share"),
        )
    )
