"""End-to-end tests for the streaming application: outputs, settings and termination."""

import json
import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fabpulse.config import EARLIEST, LATEST, Settings
from fabpulse.plans.application import run_lineage, stream_progress_metrics
from fabpulse.sources import tables
from fabpulse.streaming.app import TelemetryApp
from fabpulse.streaming.quality import QualityGate
from tests.builders import FolderTopicProducer, make_payload
from tests.comparing import assert_rows_equal, collect_sorted_rows

# In order: valid, alert, out of range, dropped at the range boundary, alert with no device ID,
# and malformed.
MIXED_PAYLOADS = [
    make_payload("a", 1),
    make_payload("a", 2, 90.0),
    make_payload("a", 3, 999.0),
    make_payload("a", 4, 150.0),
    make_payload(None, 5, vibration=0.9),
    "ping",
]


@pytest.fixture
def sender(spark, tmp_path):
    return FolderTopicProducer(spark, tmp_path)


@pytest.fixture(params=["direct", "through_history"])
def settings(request, sender, tmp_path):
    return Settings(
        str(tmp_path / "out"),
        source_folder=sender.topic.uri,
        alert_folder=str(tmp_path / "alerts"),
        history_path=(
            str(tmp_path / "history") if request.param == "through_history" else None
        ),
        starting_offsets=EARLIEST,
    )


def run_once(spark, settings):
    app = TelemetryApp(spark, settings)
    app.run(once=True)
    return app


def test_processes_each_message_exactly_once_across_restarts(
    spark, sender, settings, tmp_path
):
    sender.send(*MIXED_PAYLOADS)
    run_once(spark, settings)
    sender.send(*MIXED_PAYLOADS, make_payload("z", 60))
    run_once(spark, settings)
    app = run_once(spark, settings)

    assert dict(collect_sorted_rows(app.output_counts())) == {
        "alerts": 4,
        "curated": 2,
        "dq_summary": 13,
        "invalid_temp": 2,
        "missing_key": 4,
    }
    assert collect_sorted_rows(app.curated.read(), "device_id", "n_events") == [
        (None, 2),
        ("a", 4),
    ]
    [first_summary] = (tmp_path / "out/dq/streaming_summary").glob("*/batch=0/*.json")
    assert json.loads(first_summary.read_text()) == {
        "rows": 6,
        "out_of_range_temp": 1,
        "missing_key": 2,
        "dropped_unreported": 1,
        "epoch_id": 0,
    }
    for branch in ("alerts", "curated", "dq/summary"):
        assert (tmp_path / "out/_chk" / branch / "commits").is_dir()


def test_new_checkpoint_preserves_existing_quality_output(
    spark, sender, settings, tmp_path
):
    sender.send(*MIXED_PAYLOADS)
    run_once(spark, settings)
    app = run_once(spark, replace(settings, checkpoint_root=str(tmp_path / "fresh")))
    assert collect_sorted_rows(app.quality.summaries(), "epoch_id", "rows") == [
        (0, 6),
        (0, 6),
    ]


def test_rejects_checkpoint_from_different_source(spark, sender, settings, tmp_path):
    run_once(spark, settings)
    new_history_path = None if settings.history_path else str(tmp_path / "history")
    with pytest.raises(ValueError, match="new checkpoint_root"):
        run_once(spark, replace(settings, history_path=new_history_path))


def test_latest_skips_backlog_and_checkpoint_overrides_starting_offsets(
    spark, sender, settings
):
    sender.send(make_payload("old", 0, 90.0))
    run_once(spark, replace(settings, starting_offsets=LATEST))
    sender.send(make_payload("new", 1, 90.0))
    run_once(spark, replace(settings, starting_offsets=LATEST))
    sender.send(make_payload("newer", 2, 90.0), partition=1)
    app = run_once(spark, settings)
    assert collect_sorted_rows(app.alerts.read(), "msg_key") == [(b"new",), (b"newer",)]


def test_max_offsets_per_trigger_limits_every_batch_across_runs(
    spark, sender, settings
):
    capped_settings = replace(settings, max_offsets_per_trigger=4)
    sender.send(*MIXED_PAYLOADS)
    run_once(spark, capped_settings)
    sender.send(make_payload("z", 60), partition=1)
    app = run_once(spark, capped_settings)
    assert collect_sorted_rows(app.quality.summaries(), "epoch_id", "rows") == [
        (0, 4),
        (1, 2),
        (2, 1),
    ]
    assert dict(collect_sorted_rows(app.output_counts()))["curated"] == 2
    with pytest.raises(ValueError, match="cap"):
        app.run(once=False)


def test_debug_sinks_print_events_and_open_windows(spark, sender, settings, capsys):
    sender.send(*MIXED_PAYLOADS)
    run_once(spark, replace(settings, debug_sinks=True))
    stdout = capsys.readouterr().out
    assert "clean events, batch 0: 3 rows" in stdout
    assert "KPI windows, batch 0: 2 rows" in stdout


def test_branch_failure_stops_application(spark, sender, settings, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(QualityGate, "write_batch", fail)
    sender.send(*MIXED_PAYLOADS)
    app = TelemetryApp(spark, settings)
    with pytest.raises(StreamingQueryException, match="disk full"):
        app.run()
    assert not spark.streams.active
    lineage_by_branch = {row.branch: row for row in app.log.lineage().collect()}
    assert {name: row.status for name, row in lineage_by_branch.items()} == {
        "alerts": "stopped",
        "curated": "stopped",
        "dq": "failed",
        **({"history": "stopped"} if settings.history_path else {}),
    }
    assert "disk full" in lineage_by_branch["dq"].error


def test_running_app_processes_new_messages_until_a_branch_stops(
    spark, sender, settings
):
    app = TelemetryApp(spark, replace(settings, trigger="1 second"))
    thread = threading.Thread(target=app.run, daemon=True)

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)

    thread.start()
    try:
        wait_until(
            lambda: len(spark.streams.active) == (4 if settings.history_path else 3)
        )
        sender.send(*MIXED_PAYLOADS, make_payload("z", 60))
        wait_until(lambda: app.curated.read().count() == 2)
        assert {
            status for (status,) in collect_sorted_rows(app.log.lineage(), "status")
        } == {"running"}
    finally:
        for query in spark.streams.active[:1]:
            query.stop()
        thread.join(60)
    assert not thread.is_alive() and not spark.streams.active


def test_progress_metrics_count_every_message_in_every_branch(spark, odd_dir):
    n_messages = tables.get_event_topic(spark, odd_dir).read().count()
    progress = stream_progress_metrics(spark, odd_dir)
    non_empty_batches = progress.filter("input_rows > 0")
    assert_rows_equal(
        non_empty_batches.groupBy("branch").agg({"input_rows": "sum"}),
        [(branch, n_messages) for branch in ("history", "alerts", "curated", "dq")],
    )
    assert non_empty_batches.count() == 4 * 3
    for row in non_empty_batches.collect():
        assert row.input_rows_per_second > 0 and row.batch_duration_ms > 0
        assert (
            row.processed_rows_per_second
            == 1000 * row.input_rows / row.batch_duration_ms
        )
        assert 0 < row.max_wait_ms < 600_000
        assert row.min_latency_ms < row.max_latency_ms
        assert (
            (row.state_rows > 0) == (row.state_bytes > 0) == (row.branch == "curated")
        )


def test_lineage_traces_every_output_to_source_topic(spark, odd_dir):
    topic = tables.get_event_topic(spark, odd_dir)
    rows = run_lineage(spark, odd_dir).collect()
    assert sorted(
        (row.branch, row.output_dataset.rpartition("/")[2]) for row in rows
    ) == [
        ("alerts", "alerts"),
        ("curated", "curated"),
        ("dq", "invalid_temp"),
        ("dq", "missing_key"),
        ("dq", "streaming_summary"),
        ("history", "history"),
    ]
    [history] = [row for row in rows if row.branch == "history"]
    assert history.input_dataset == topic.uri
    assert {row.input_dataset for row in rows if row != history} == {
        history.output_dataset
    }
    assert {(row.input_rows, row.status, row.error) for row in rows} == {
        (topic.read().count(), "completed", None)
    }
    assert all(row.started_at < row.ended_at for row in rows)
