"""Micro-batch consumers produce the same result regardless of batch boundaries and failures."""

import time
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.functions.times import HOUR
from fabpulse.operators.anomalies import window_baselines
from fabpulse.operators.events import parse_messages
from fabpulse.schemas import MESSAGE_METADATA_SCHEMA
from fabpulse.sources import tables
from fabpulse.sources.replay import with_period_batches
from fabpulse.storage.batch_log import BatchId
from fabpulse.streaming.branch import Branch, run
from fabpulse.streaming.deliveries import DeliveryLog
from fabpulse.streaming.live_windows import BaselineAnomalyDetector, KpiSnapshot
from fabpulse.streaming.merges import (
    DedupAlertSink,
    DeviceStateSink,
    DedupEventSink,
    MinuteKpiSink,
)
from fabpulse.streaming.one_off import consume_backlog, consume_batches
from fabpulse.streaming.patterns import (
    AlertCooldown,
    InactivityDetector,
    HeatThenVibrationDetector,
)
from fabpulse.streaming.quality import QualityGate
from tests.builders import (
    FolderTopicProducer,
    at,
    list_data_files,
    make_event,
    make_events_df,
    make_kpi,
    make_kpis_df,
    make_messages_df,
    make_payload,
)
from tests.comparing import assert_rows_equal


def crash_before_commit(branch, monkeypatch):
    """Fail the next micro-batch after it writes its output but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def write_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run(branch)


def make_event_batches(max_delay):
    """Generate an hour of events at 20-second steps, with gaps and duplicates, in four batches."""
    rng = Random(max_delay)
    temperatures = [70.0, 90.5]
    vibrations = [0.1, 0.1, 0.7]
    events = [
        (
            seconds,
            make_payload(
                device, seconds, rng.choice(temperatures), rng.choice(vibrations)
            ),
        )
        for device, probability in {
            "busy": 0.9,
            "usual": 0.4,
            "rare": 0.06,
            None: 0.1,
        }.items()
        for seconds in range(1800, 5400, 20)
        if rng.random() < probability
    ]
    events += rng.choices(events, k=40)
    events.sort(key=lambda event: event[0] + rng.uniform(0, max_delay))
    batch_size = len(events) // 4 + 1
    return [
        [payload for _, payload in events[n * batch_size : (n + 1) * batch_size]]
        for n in range(4)
    ]


@pytest.mark.parametrize(
    ("kind", "max_delay"),
    [
        (MinuteKpiSink, 3600),
        (DeviceStateSink, 3600),
        (DedupAlertSink, 3600),
        (DedupEventSink, 3600),
        (KpiSnapshot, 3600),
        (DeliveryLog, 0),
        (BaselineAnomalyDetector, 30),
        (AlertCooldown, 3600),
        (HeatThenVibrationDetector, 3600),
        (InactivityDetector, 3600),
    ],
)
def test_output_after_restarts_and_crash_matches_single_run(
    spark, tmp_path, monkeypatch, kind, max_delay
):
    options = {}
    if kind is BaselineAnomalyDetector:
        history = [make_kpi("busy", 30 * n, 78.0 + n % 5) for n in range(10)]
        options["baselines"] = window_baselines(make_kpis_df(spark, history))
    producer = FolderTopicProducer(spark, tmp_path)
    for batch_id, batch in enumerate(make_event_batches(max_delay)):
        producer.send(*batch)
        consumer = kind(spark, str(tmp_path / "output"), **options)
        branch = Branch(consumer, producer.topic, str(tmp_path / "checkpoint"))
        if batch_id == 2:
            crash_before_commit(branch, monkeypatch)
        run(branch)
    expected_df = consume_backlog(spark, producer.topic, kind, **options).read()
    assert not expected_df.isEmpty()
    assert_rows_equal(consumer.read(), expected_df)


def test_task_retries_count_and_quarantine_rows_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    events_df = make_events_df(
        spark,
        [
            make_event(),
            make_event(None, temperature=999.0),
            make_event(temperature=150.0),
        ]
        * 10,
    )
    quality_gate = QualityGate(spark, str(tmp_path))
    quality_gate.write_batch(
        events_df.repartition(3).mapInArrow(fail_first_attempt, events_df.schema),
        BatchId("r", 0),
    )
    assert_rows_equal(quality_gate.audit(), [("r", 0, 30, 10, 10, 10, 0, 10, 10)])


def test_counts_are_recomputed_when_observation_times_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(600)))
    monkeypatch.setattr("fabpulse.streaming.quality.OBSERVATION_WAIT_SECONDS", 0.1)
    quality_gate = QualityGate(spark, str(tmp_path))
    quality_gate.write_batch(
        make_events_df(spark, [make_event(), make_event(None)]), BatchId("r", 0)
    )
    assert_rows_equal(quality_gate.totals(), [(2, 0, 1, 0)])


def make_detector_runner(spark, tmp_path, detector_cls):
    producer = FolderTopicProducer(spark, tmp_path)
    consumer = detector_cls(spark, str(tmp_path / "output"))

    def run_batch(*payloads):
        producer.send(*payloads)
        run(Branch(consumer, producer.topic, str(tmp_path / "checkpoint")))
        return consumer.read()

    return run_batch


def test_cooldown_persists_across_batches(spark, tmp_path):
    run_batch = make_detector_runner(spark, tmp_path, AlertCooldown)
    assert run_batch(make_payload("a", 0, 70.0)).isEmpty()
    assert_rows_equal(
        run_batch(make_payload("a", 0, 90.0), make_payload("a", 200, 90.0)),
        [("a", at(0), 2)],
    )
    assert_rows_equal(
        run_batch(
            make_payload("a", 299.999, 90.0),
            make_payload("a", 300, 90.0),
            make_payload("a", 599, 90.0),
        ),
        [("a", at(0), 3), ("a", at(300), 2)],
    )
    assert_rows_equal(
        run_batch(make_payload("a", 100, 90.0), make_payload("a", 600, 90.0)),
        [("a", at(0), 4), ("a", at(300), 2), ("a", at(600), 1)],
    )


def test_clock_skew_does_not_suppress_alerts_from_other_devices(spark, tmp_path):
    run_batch = make_detector_runner(spark, tmp_path, AlertCooldown)
    run_batch(make_payload("fast", 3600, 90.0))
    notifications_df = run_batch(
        make_payload("a", 10, 90.0), make_payload("b", 20, 90.0)
    )
    assert_rows_equal(
        notifications_df, [("fast", at(3600), 1), ("a", at(10), 1), ("b", at(20), 1)]
    )


def test_late_alert_shifts_later_notifications_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    run_batch = make_detector_runner(spark, tmp_path, AlertCooldown)
    run_batch(
        *(
            make_payload("a", seconds, 90.0)
            for seconds in [-100, 100, *range(1000, 7600, 200)]
        )
    )
    earlier_files = {
        path for path in list_data_files(tmp_path / "output") if "hour=11" in path
    }
    notifications_df = run_batch(make_payload("a", 800, 90.0))
    assert_rows_equal(
        notifications_df,
        [("a", at(seconds), 2) for seconds in [-100, *range(800, 7600, 400)]],
    )
    assert earlier_files and earlier_files <= list_data_files(tmp_path / "output")


def test_inactivity_is_reported_before_device_resumes(spark, tmp_path):
    run_batch = make_detector_runner(spark, tmp_path, InactivityDetector)
    assert run_batch(make_payload("a", 0), make_payload("b", 300)).isEmpty()
    assert_rows_equal(run_batch(make_payload("b", 301)), [("a", at(0), None)])
    assert_rows_equal(
        run_batch(make_payload("a", 400), make_payload("b", 500)),
        [("a", at(0), at(400))],
    )
    assert_rows_equal(run_batch(make_payload("a", 501)), [("a", at(0), at(400))])


def test_late_event_can_become_first_vibration_match(spark, tmp_path):
    run_batch = make_detector_runner(spark, tmp_path, HeatThenVibrationDetector)
    assert run_batch(make_payload("a", 0, 90.0, 0.9)).isEmpty()
    assert_rows_equal(
        run_batch(make_payload("a", 60, 70.0, 0.6)), [("a", at(0), 90.0, at(60), 0.6)]
    )
    assert_rows_equal(
        run_batch(make_payload("a", 30, 70.0, 0.7)), [("a", at(0), 90.0, at(30), 0.7)]
    )


def test_cross_hour_match_is_preserved_when_first_hour_is_updated(spark, tmp_path):
    run_batch = make_detector_runner(spark, tmp_path, HeatThenVibrationDetector)
    run_batch(make_payload("a", 3610, 70.0, 0.6))
    for seconds in (3590, 1800):
        assert_rows_equal(
            run_batch(make_payload("a", seconds, 90.0)),
            [("a", at(3590), 90.0, at(3610), 0.6)],
        )


@pytest.mark.parametrize(
    "kind", [AlertCooldown, HeatThenVibrationDetector, InactivityDetector]
)
def test_patterns_in_hourly_batches_of_sample_topic_match_single_run(
    spark, sample_dir, kind
):
    topic = tables.get_event_topic(spark, sample_dir)
    hourly_consumer = consume_batches(with_period_batches(topic.read(), HOUR), kind)
    assert_rows_equal(
        hourly_consumer.read(), consume_backlog(spark, topic, kind).read()
    )


def test_small_batch_writes_only_updated_devices_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DeviceStateSink, "parts", 3)
    sink = DeviceStateSink(spark, str(tmp_path))
    event_df = parse_messages(
        make_messages_df(spark, [make_payload()]), *MESSAGE_METADATA_SCHEMA.names
    )
    stored_row_counts = []
    for batch_id, n_devices in enumerate([100_000, 100, 100, 100]):
        device_ids = F.sequence(F.lit(1), F.lit(n_devices)).cast("array<string>")
        batch_df = event_df.withColumn("device_id", F.explode(device_ids))
        sink.merge_batch(sink.changes(batch_df), BatchId("r", batch_id))
        stored_row_counts.append(spark.read.parquet(str(tmp_path)).count())
    assert stored_row_counts == [100_000, 100_100, 100_000, 100_100]
    assert_rows_equal(sink.read().groupBy("n_events").count(), [(1, 99_900), (4, 100)])
