"""Tests for folder topics, consumer offsets, and splitting a backlog into batches."""

import sys
from collections import Counter
from random import Random

import pytest

from fabpulse.operators.events import reading_records
from fabpulse.operators.positions import get_committed_offsets, with_capped_batches
from fabpulse.operators.topic_health import OFFSETS_PER_BLOCK, find_offset_gaps
from fabpulse.plans.ingestion import topic_tail
from fabpulse.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, OFFSET_SCHEMA
from fabpulse.sources import tables
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.sources.replay import Replay, Throttle
from fabpulse.streaming.alerts import CommittingAlertPublisher
from fabpulse.streaming.branch import Branch, run
from fabpulse.streaming.deliveries import DeliveryLog
from tests.builders import (
    NOON,
    FolderTopicProducer,
    at,
    make_event,
    make_events_df,
    make_df,
    make_payload,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.odd_tables import write_tables


@pytest.mark.parametrize("cap", [1, 7, 100, 301, 1000])
def test_capped_batches_are_full_and_preserve_offset_order(spark, cap):
    sparse_offsets = sorted(Random(0).sample(range(2**62), 100))
    offsets = {0: range(100), 1: sparse_offsets, 2: [*range(99), 2**40], 3: [5]}
    rows = [
        (None, None, partition, offset, NOON)
        for partition in offsets
        for offset in offsets[partition]
    ]
    batched_rows = collect_sorted_rows(
        with_capped_batches(make_df(spark, rows, MESSAGE_SCHEMA), cap),
        *MESSAGE_ID_COLUMNS,
        "batch",
    )

    batch_sizes = Counter(batch for *_, batch in batched_rows)
    assert batch_sizes == Counter(rank // cap for rank in range(len(rows)))
    for partition in offsets:
        batch_ids = [
            batch
            for row_partition, _, batch in batched_rows
            if row_partition == partition
        ]
        assert batch_ids == sorted(batch_ids)


def test_capped_batches_consume_partitions_proportionally(spark):
    rows = [
        (None, None, partition, offset, NOON)
        for partition, size in [(0, 30), (1, 10)]
        for offset in range(size)
    ]
    batched_df = with_capped_batches(make_df(spark, rows, MESSAGE_SCHEMA), 20)
    assert Counter(collect_sorted_rows(batched_df, "batch", "partition_id")) == {
        (0, 0): 15,
        (0, 1): 5,
        (1, 0): 15,
        (1, 1): 5,
    }


def test_interrupted_catch_up_resumes_within_batch_size_limit(spark, tmp_path):
    producer = FolderTopicProducer(spark, tmp_path)
    throttle_path = str(tmp_path / "throttle")
    producer.send(*["{}"] * 5)
    interrupted_replay = Replay(spark, throttle_path).enqueue(
        with_capped_batches(producer.topic.read(), 2)
    )
    with pytest.raises(SystemExit):
        interrupted_replay.deliver(sys.exit)
    producer.send("{}", "{}")

    throttle = Throttle(spark, producer.topic, throttle_path, 2)
    log = DeliveryLog(spark, str(tmp_path / "log"))
    throttle.catch_up(
        lambda _: run(Branch(log, throttle.topic, str(tmp_path / "checkpoint")))
    )
    assert collect_sorted_rows(log.batch_sizes(), "batch", "n_messages") == [
        (0, 2),
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted_rows(log.read()) == [(0, 7, 0, 6)]


def test_resumed_publisher_commits_consumed_offsets(spark, tmp_path):
    producer = FolderTopicProducer(spark, tmp_path)
    alerts_topic = FolderTopic(spark, str(tmp_path / "alerts"))
    producer.send(
        make_payload("done", 0, 90.0),
        make_payload("owed", 1, 90.0),
        make_payload("calm", 2),
    )
    producer.send(make_payload("new partition", 3, 90.0), partition=1)
    publisher = CommittingAlertPublisher(
        spark, alerts_topic, str(tmp_path / "commits"), first_batch_id=8
    )
    starting_offsets_df = make_df(spark, [(0, 1)], OFFSET_SCHEMA)
    branch = Branch(
        publisher, producer.topic, str(tmp_path / "checkpoint"), starting_offsets_df
    )
    run(branch)
    producer.send(make_payload("later", 4, 90.0))
    run(branch)

    assert collect_sorted_rows(alerts_topic.read(), "msg_key") == [
        (b"later",),
        (b"new partition",),
        (b"owed",),
    ]
    assert collect_sorted_rows(publisher.commits(), "batch_id", "partition_id") == [
        (8, 0),
        (8, 1),
        (9, 0),
    ]
    assert collect_sorted_rows(get_committed_offsets(publisher.commits())) == [
        ("alerts", 0, 5),
        ("alerts", 1, 4),
    ]


def test_publish_assigns_unique_offsets_and_is_idempotent_per_delivery_id(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    records_df = reading_records(
        make_events_df(spark, [make_event()] * 6).repartition(2)
    )
    for delivery_id in (None, "nightly", "nightly"):
        topic.publish(records_df, delivery_id)
    message_ids = collect_sorted_rows(topic.read(), *MESSAGE_ID_COLUMNS)
    assert len(message_ids) == len(set(message_ids)) == 12


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_each_key_is_published_to_one_partition_at_any_scale(
    spark, data_root, tmp_path, scale
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=5)
    topic.publish(reading_records(tables.readings(spark, f"{data_root}/{scale}")))
    key_partition_pairs = collect_sorted_rows(
        topic.read().select("msg_key", "partition_id").distinct()
    )
    partitions_per_key = Counter(key for key, _ in key_partition_pairs)
    assert partitions_per_key.pop(None) == 5 and set(partitions_per_key.values()) == {1}


def test_per_key_order_is_preserved_across_tasks_and_deliveries(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for start in (0, 50):
        numbers_df = spark.range(start, start + 50, numPartitions=4)
        topic.publish(numbers_df.selectExpr("'a' AS key", "string(id) AS value"))
    published_rows = collect_sorted_rows(topic.read(), *MESSAGE_ID_COLUMNS, "msg_value")
    assert [int(value) for *_, value in published_rows] == list(range(100))
    assert len(topic.read().inputFiles()) == 8


def test_topic_tail_prints_five_untruncated_messages_per_batch(spark, tmp_path, capsys):
    value = "long " * 100
    write_tables(
        tmp_path,
        sensor_events=[(None, value.encode(), 0, offset, NOON) for offset in range(9)],
    )
    assert topic_tail(spark, str(tmp_path), printing=True).count() == 9
    assert capsys.readouterr().out.count(value) == 5


def test_finds_offset_gaps_within_and_across_blocks(spark):
    gaps = [(-3, 2), (127, 127), (256, 383), (512, 512), (700, 701), (703, 703)]
    gaps += [
        (OFFSETS_PER_BLOCK - 1, OFFSETS_PER_BLOCK),
        (1024, OFFSETS_PER_BLOCK - 300),
    ]
    offsets = [
        offset
        for offset in range(-200, OFFSETS_PER_BLOCK + 300)
        if not any(first <= offset <= last for first, last in gaps)
    ]
    rows = [(None, None, 0, offset, at(-offset)) for offset in offsets] + [
        (None, None, 1, 127, NOON)
    ]
    assert_rows_equal(
        find_offset_gaps(make_df(spark, rows, MESSAGE_SCHEMA)),
        [
            (0, first, last, last - first + 1, at(1 - first), at(-1 - last))
            for first, last in gaps
        ],
    )
