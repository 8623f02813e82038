"""Helpers to run a single consumer over recorded messages with a fresh output and checkpoint."""

from __future__ import annotations

from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from fabpulse.config import EARLIEST
from fabpulse.sources.replay import Replay
from fabpulse.sources.topic import Topic
from fabpulse.storage.workspace import make_unique_path
from fabpulse.streaming.branch import Branch, Consumer, batch_by_batch, run

C = TypeVar("C", bound=Consumer)


def consume_backlog(
    spark: SparkSession,
    topic: Topic,
    kind: type[C],
    start: str = EARLIEST,
    **options: Any,
) -> C:
    """Process a topic's backlog and return the consumer so its output can be read."""
    run_dir = make_unique_path(spark, kind.name)
    consumer = kind(spark, f"{run_dir}/output", **options)
    run(Branch(consumer, topic, f"{run_dir}/checkpoint", start))
    return consumer


def consume_batches(messages: DataFrame, kind: type[C], **options: Any) -> C:
    """Replay messages as one micro-batch per ``batch`` value, with no empty batches in between."""
    spark = messages.sparkSession
    run_dir = make_unique_path(spark, kind.name)
    replay = Replay(spark, f"{run_dir}/replay").enqueue(messages)
    consumer = kind(spark, f"{run_dir}/output", **options)
    with batch_by_batch(
        [Branch(consumer, replay.topic, f"{run_dir}/checkpoint")]
    ) as process_batch:
        replay.deliver(process_batch)
    return consumer
