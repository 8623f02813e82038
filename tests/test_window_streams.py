"""Tests for windowed aggregations across batches and restarts. Each ``run`` restarts from the checkpoint."""

import pyarrow.parquet as pq
import pytest

from fabpulse.operators.anomalies import window_baselines
from fabpulse.streaming.appends import CuratedKpiSink, DeviceSessionSink
from fabpulse.streaming.branch import Branch, batch_by_batch, run
from fabpulse.streaming.live_windows import BaselineAnomalyDetector, KpiSnapshot
from fabpulse.streaming.run_log import RunLog
from tests.builders import (
    FolderTopicProducer,
    at,
    list_data_files,
    make_kpi,
    make_kpis_df,
    make_payload,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture(params=["heap", "rocksdb"])
def state_store(request, monkeypatch, tmp_path):
    """Run the test with the on-heap state store (local mode) and with RocksDB (cluster mode)."""
    monkeypatch.setattr(
        "fabpulse.streaming.tuning.is_local", lambda _: request.param == "heap"
    )
    yield
    assert any(tmp_path.rglob("*.changelog")) == (request.param == "rocksdb")


def set_up_stream(spark, tmp_path, consumer_cls, **options):
    producer = FolderTopicProducer(spark, tmp_path)
    consumer = consumer_cls(spark, str(tmp_path / "output"), **options)
    return (
        producer,
        consumer,
        Branch(consumer, producer.topic, str(tmp_path / "checkpoint")),
    )


def test_windows_are_written_once_when_the_watermark_passes_them(
    spark, tmp_path, state_store
):
    producer, sink, branch = set_up_stream(spark, tmp_path, CuratedKpiSink)
    columns = ("device_id", "window_start", "n_events", "avg_temperature_c")
    producer.send(
        make_payload("a", 5, 1.0),
        make_payload("a", 20, 3.0),
        make_payload("a", 59.999, 9.0),
    )
    producer.send(make_payload("b", 29.999, 5.0))
    run(branch)
    assert sink.read().isEmpty()

    producer.send(make_payload("a", 10, 8.0), make_payload("a", 60, 7.0))
    run(branch)
    first_window_rows = [("a", at(0), 3, 4.0), ("b", at(0), 1, 5.0)]
    assert_rows_equal(sink.read().select(*columns), first_window_rows)

    producer.send(
        make_payload("a", 11, 100.0),
        make_payload("a", 31, 1.0),
        make_payload(None, 300),
    )
    run(branch)
    assert_rows_equal(
        sink.read().select(*columns),
        [*first_window_rows, ("a", at(30), 2, 5.0), ("a", at(60), 1, 7.0)],
    )
    assert {
        path.rpartition("/")[0] for path in list_data_files(tmp_path / "output")
    } == {"date=2025-08-17/hour=12"}


def test_late_events_are_dropped_after_one_batch_grace_period(spark, tmp_path):
    producer, sink, branch = set_up_stream(spark, tmp_path, CuratedKpiSink)
    log = RunLog(spark, str(tmp_path / "log"))
    with batch_by_batch([branch], monitor=log) as process_batch:
        for batch in (
            [make_payload("a", 5), make_payload("z", 120)],
            [make_payload("a", 6)],
            [make_payload("a", 7)],
        ):
            producer.send(*batch)
            process_batch(is_last=False)
    assert collect_sorted_rows(sink.read(), "device_id", "n_events") == [("a", 2)]
    assert collect_sorted_rows(log.progress(), "batch_id", "rows_dropped_late") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_invalid_event_does_not_advance_watermark(spark, tmp_path):
    producer, sink, branch = set_up_stream(spark, tmp_path, CuratedKpiSink)
    producer.send(make_payload("a", 5), make_payload("a", 3600, temperature=150.0))
    run(branch)
    assert sink.read().isEmpty()


def test_writers_per_hour_limits_file_count(spark, tmp_path):
    producer, sink, branch = set_up_stream(
        spark, tmp_path, CuratedKpiSink, writers_per_hour=1
    )
    producer.send(
        *(make_payload(f"d{n}", 1800 * (n % 4)) for n in range(80)),
        make_payload("z", 9000),
    )
    run(branch)
    assert sink.read().count() == 80
    assert len(list_data_files(tmp_path / "output")) == 2


def test_window_timestamps_are_written_with_parquet_statistics(spark, tmp_path):
    producer, _, branch = set_up_stream(spark, tmp_path, CuratedKpiSink)
    producer.send(make_payload("a", 5), make_payload("z", 60))
    run(branch)
    [path] = list_data_files(tmp_path / "output")
    file_metadata = pq.read_metadata(tmp_path / "output" / path)
    column_metadata = file_metadata.row_group(0).column(
        file_metadata.schema.names.index("window_start")
    )
    assert column_metadata.statistics.min == at(0)


def test_later_batch_can_merge_two_open_sessions(spark, tmp_path, state_store):
    producer, sink, branch = set_up_stream(spark, tmp_path, DeviceSessionSink)
    producer.send(
        make_payload("a", 0),
        make_payload("a", 70),
        make_payload("b", 0),
        make_payload("b", 60.001),
    )
    run(branch)
    producer.send(make_payload("a", 60), make_payload("z", 160))
    run(branch)
    assert_rows_equal(
        sink.read().select("device_id", "session_start", "session_end", "n_events"),
        [
            ("a", at(0), at(130), 3),
            ("b", at(0), at(60), 1),
            ("b", at(60.001), at(120.001), 1),
        ],
    )


def test_snapshot_includes_open_windows_and_late_events(spark, tmp_path, state_store):
    producer, snapshot, branch = set_up_stream(spark, tmp_path, KpiSnapshot)
    assert snapshot.read().isEmpty()
    for seconds in (0, 7200, 7201, 1):
        producer.send(make_payload("a", seconds))
        run(branch)
    assert_rows_equal(
        snapshot.read().select("window_start", "n_events"), [(at(0), 2), (at(7200), 2)]
    )
    retained_batches = {
        path.name for path in (tmp_path / "output").glob("run=*/batch=*")
    }
    assert retained_batches == {"batch=2", "batch=3"}


def test_anomaly_is_flagged_immediately_and_can_be_retracted(
    spark, tmp_path, state_store
):
    history = [
        make_kpi(device, 30 * n, 70.0 + n % 2) for device in "ab" for n in range(10)
    ]
    baselines_df = window_baselines(make_kpis_df(spark, [*history, make_kpi("new")]))
    producer, detector, branch = set_up_stream(
        spark, tmp_path, BaselineAnomalyDetector, baselines=baselines_df
    )
    producer.send(
        make_payload("a", 1, 80.0),
        make_payload("b", 1, 70.0),
        make_payload("new", 1, 99.0),
    )
    run(branch)
    assert collect_sorted_rows(detector.read(), "device_id", "avg_temperature_c") == [
        ("a", 80.0)
    ]
    producer.send(make_payload("a", 2, 61.0), make_payload("b", 2, 50.0))
    run(branch)
    assert collect_sorted_rows(detector.read(), "device_id", "avg_temperature_c") == [
        ("b", 60.0)
    ]
