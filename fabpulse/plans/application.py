"""Jobs that run the whole telemetry application over recorded data."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import EARLIEST, Settings
from fabpulse.operators.events import (
    filter_valid_events,
    parse_messages,
    reading_records,
)
from fabpulse.operators.kpis import with_hour_partitions
from fabpulse.plans import sql
from fabpulse.sources import tables
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.sources.replay import Replay, with_batches_split_at
from fabpulse.storage.workspace import make_unique_path
from fabpulse.streaming.alerts import AlertPublisher
from fabpulse.streaming.app import TelemetryApp
from fabpulse.streaming.appends import CuratedKpiSink, EventHistory
from fabpulse.streaming.branch import Branch, run

RESTART_AT = datetime(2026, 3, 16, tzinfo=UTC)

# Target input size per KPI write task, in bytes of stored messages.
_BYTES_PER_WRITER = 256 * 2**20


def _settings(spark: SparkSession, source: FolderTopic) -> Settings:
    """Build settings for backlog processing, trading one batch of latency for throughput."""
    base_path = make_unique_path(spark, "app")
    return Settings(
        base_path,
        source_folder=source.uri,
        alert_folder=f"{base_path}/alerts",
        history_path=f"{base_path}/history",
        starting_offsets=EARLIEST,
    )


def _run_app_to_completion(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> TelemetryApp:
    settings = _settings(spark, tables.get_event_topic(spark, data_dir))
    app = TelemetryApp(spark, replace(settings, max_offsets_per_trigger=cap))
    app.run(once=True)
    return app


def telemetry_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application over the whole event topic and count the records in each output.

    Returns ``n`` for each ``output``: published alerts, closed device windows, events covered by
    the data quality summaries, and rows in each quarantine table. All counts are read from the
    output files.
    """
    return _run_app_to_completion(spark, data_dir).output_counts()


TELEMETRY_APP_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT 'alerts' AS output, count(*) AS n FROM clean WHERE {sql.IS_ALERT}
UNION ALL SELECT 'curated', count(*) FROM ({sql.device_window_kpis("clean")})
    WHERE window_end <= (SELECT max(event_ts) FROM clean) - INTERVAL '30 seconds'
UNION ALL SELECT 'dq_summary', count(*) FROM events
UNION ALL SELECT 'invalid_temp', count(*) FROM events WHERE {sql.HAS_INVALID_TEMP}
UNION ALL SELECT 'missing_key', count(*) FROM events WHERE {sql.HAS_MISSING_KEY}
"""


def telemetry_app_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the application midway, restart it from its checkpoints, and return the KPI table.

    The first run processes messages that arrived before ``restart_at``, the second the rest. Windows
    open at the restart include events from both runs; windows already written drop late events.
    """
    messages_df = with_batches_split_at(
        tables.get_event_topic(spark, data_dir).read(), restart_at
    )
    replay = Replay(spark, make_unique_path(spark, "replay")).enqueue(messages_df)
    settings = _settings(spark, replay.topic)
    replay.deliver(lambda _: TelemetryApp(spark, settings).run(once=True))
    return TelemetryApp(spark, settings).curated.read().drop("date", "hour")


TELEMETRY_APP_RESTART_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, kept AS (
    SELECT * FROM clean
    WHERE broker_ts < TIMESTAMP '2026-03-16' OR coalesce(
        {sql.time_bucket("30 seconds", "event_ts")} + INTERVAL '60 seconds'
            > (SELECT max(event_ts) FROM clean WHERE broker_ts < TIMESTAMP '2026-03-16'), true)
)
SELECT * FROM ({sql.device_window_kpis("kept")})
WHERE window_end <= (SELECT max(event_ts) FROM clean) - INTERVAL '30 seconds'
"""


def round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical readings, stream them into alerts and KPIs, and reconcile hourly counts.

    An end-to-end smoke test of the encoder, parser, rules and sinks. Per event-time ``date`` and
    ``hour``, ``n_curated`` equals ``n_clean`` minus the events in windows that are still open.
    """
    base_path = make_unique_path(spark, "round_trip")
    event_topic = FolderTopic(spark, f"{base_path}/events")
    alert_topic = FolderTopic(spark, f"{base_path}/alerts")
    event_topic.publish(reading_records(tables.readings(spark, data_dir)))
    history = EventHistory(spark, f"{base_path}/history")
    run(Branch(history, event_topic, f"{base_path}/checkpoints/history"))
    n_writers = event_topic.size() // _BYTES_PER_WRITER + 1
    curated_sink = CuratedKpiSink(
        spark, f"{base_path}/curated", writers_per_hour=n_writers
    )
    run(
        Branch(AlertPublisher(alert_topic), history, f"{base_path}/checkpoints/alerts"),
        Branch(curated_sink, history, f"{base_path}/checkpoints/curated"),
    )

    def select_hour_counter(df: DataFrame, count_col: str) -> DataFrame:
        return with_hour_partitions(df, "event_ts").select(
            "date", "hour", F.lit(1).alias(count_col)
        )

    curated_df = curated_sink.read().select(
        "date", "hour", F.col("n_events").alias("n_curated")
    )
    return (
        select_hour_counter(filter_valid_events(history.read()), "n_clean")
        .unionByName(
            select_hour_counter(parse_messages(alert_topic.read()), "n_alerts"),
            allowMissingColumns=True,
        )
        .unionByName(curated_df, allowMissingColumns=True)
        .groupBy("date", "hour")
        .agg(
            F.count("n_clean").alias("n_clean"),
            F.count("n_alerts").alias("n_alerts"),
            F.try_divide(F.count("n_alerts"), F.count("n_clean")).alias("alert_rate"),
            F.coalesce(F.sum("n_curated"), F.lit(0)).alias("n_curated"),
        )
    )


ROUND_TRIP_CHECK_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.PUBLISHED_CTE}, clean AS (SELECT * FROM published WHERE {sql.IS_CLEAN})
SELECT {sql.partition_columns("event_ts")}, count(*) AS n_clean, {sql.count_if(sql.IS_ALERT)} AS n_alerts,
    n_alerts / n_clean AS alert_rate, {sql.count_if("closed")} AS n_curated
FROM (
    SELECT *, {sql.time_bucket("30 seconds", "event_ts")} + INTERVAL '60 seconds'
        <= max(event_ts) OVER () AS closed
    FROM clean
)
GROUP BY 1, 2
"""


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application and return rates, duration, state size and latency of every batch.

    Returns one row per branch and batch, read from the JSON Lines log that the application writes
    for dashboards. The topic is processed in three batches.
    """
    batch_size = math.ceil(tables.read_messages(spark, data_dir).count() / 3)
    return _run_app_to_completion(
        spark, data_dir, cap=max(batch_size, 1)
    ).log.progress()


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application and return each branch's input, outputs and final status.

    Returns one row per run, branch and output. Follow ``input_dataset`` upstream to trace an
    incorrect output back to the topic, along with the batches and checkpoint involved.
    """
    return _run_app_to_completion(spark, data_dir).log.lineage()
