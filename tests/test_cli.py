"""End-to-end CLI tests: publishing, running jobs, reporting and table maintenance."""

import pyarrow.parquet as pq
import pytest

from fabpulse.cli import main
from fabpulse.plans.catalog import discover_jobs
from fabpulse.schemas import EVENT_SCHEMA
from fabpulse.storage.curated import CuratedTable
from tests.builders import make_arrow_table, make_event, make_kpi
from tests.comparing import assert_rows_equal, collect_sorted_rows

READINGS = [
    make_event("a", 1, 70.0),
    make_event("a", 2, 90.0),
    make_event("b", 3, 999.0),
    make_event("z", 600),
]


@pytest.fixture
def cli(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a command against folder-backed topics and returns stdout."""
    for env_var in ("SOURCE_FOLDER", "ALERT_FOLDER"):
        monkeypatch.setenv(env_var, str(tmp_path / env_var.lower()))
    monkeypatch.setenv("S3_BUCKET_ROOT", str(tmp_path / "out"))
    monkeypatch.setenv("STARTING_OFFSETS", "earliest")

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def write_readings(path, readings):
    pq.write_table(make_arrow_table(readings, EVENT_SCHEMA), path)
    return path


def test_publish_run_and_report_end_to_end(spark, cli, tmp_path):
    cli("publish", write_readings(tmp_path / "readings.parquet", READINGS))
    assert cli("tail", "--once", "--rows", 3).count('{"device_id"') == 3

    cli("run", "--once")
    assert 'a | {"device_id":"a","event_ts":"2025-08-17T12:00:02.000Z"' in cli(
        "dump-alerts"
    )
    assert "|80.0 " in cli("report")
    assert "|80.0 " not in cli("report", "--at", "2025-08-17", "11")
    assert cli("runs", "lineage").count("completed") == 5

    cli("follow", "sessions", "--once")
    sessions = spark.read.parquet(str(tmp_path / "out/sessions"))
    assert collect_sorted_rows(sessions, "device_id", "n_events") == [("a", 2)]

    cli("follow", "cooldown", "--once")
    assert "|notified_at " in cli("show", "cooldown")

    cli("follow", "alert_table", "--once")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/alert_table")), "device_id"
    ) == [("a",)]
    cli("follow", "baseline_deviations", "--once")
    assert "|baseline_deviations" in cli("runs", "progress")


def test_table_maintenance_commands(spark, cli, tmp_path):
    table_path = tmp_path / "kpis"
    cli("backfill", table_path, write_readings(tmp_path / "readings.parquet", READINGS))
    cli(
        "upsert",
        table_path,
        write_readings(tmp_path / "correction.parquet", [make_event("a", 5, 60.0)]),
    )
    cli("compact", table_path, "--date", "2025-08-17")
    assert_rows_equal(
        CuratedTable(spark, str(table_path)).read(),
        [make_kpi("a", 0, 60.0), make_kpi("z", 600)],
    )

    cli("roll-up", table_path, tmp_path / "tiers")
    daily_rollup = spark.read.parquet(str(tmp_path / "tiers/day"))
    assert collect_sorted_rows(daily_rollup, "device_id", "avg_temperature_c") == [
        ("a", 60.0),
        ("z", 70.0),
    ]


def test_lists_and_runs_jobs(spark, cli, odd_dir, tmp_path):
    assert [line.split()[0] for line in cli("jobs").splitlines()] == list(
        discover_jobs()
    )
    assert "last attempt" in cli("jobs", "dq_rate_trend")
    cli("job", "dq_rate_trend", odd_dir, "--output", tmp_path / "trend")
    output_df = spark.read.parquet(str(tmp_path / "trend"))
    assert_rows_equal(output_df, discover_jobs()["dq_rate_trend"].run(spark, odd_dir))
