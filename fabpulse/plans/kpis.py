"""Jobs that compute KPIs from the event topic or historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabpulse.functions.times import HOUR
from fabpulse.operators import kpis
from fabpulse.operators.events import filter_valid_events
from fabpulse.plans import sql
from fabpulse.sources import tables
from fabpulse.sources.replay import with_even_batches, with_period_batches
from fabpulse.streaming.appends import (
    CuratedKpiSink,
    DeviceSessionSink,
    SlidingLineKpiSink,
)
from fabpulse.streaming.live_windows import KpiSnapshot
from fabpulse.streaming.merges import MinuteKpiSink
from fabpulse.streaming.one_off import consume_backlog, consume_batches


def windowed_kpis(
    spark: SparkSession, data_dir: str, window: str = "30 seconds"
) -> DataFrame:
    """Compute device KPIs from historical readings in batch, reusing the streaming aggregation.

    Returns one row per device and window with valid readings: their count, mean temperature and
    peak vibration. Readings with a null device ID form their own group.
    """
    events = filter_valid_events(tables.readings(spark, data_dir))
    return kpis.with_hour_partitions(kpis.windowed_kpis(events, window))


WINDOWED_KPIS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT *, {sql.partition_columns("window_start")} FROM ({sql.device_window_kpis("clean_readings")})
"""


def curated_kpi_stream(
    spark: SparkSession,
    data_dir: str,
    window: str = "30 seconds",
    watermark: str = "30 seconds",
) -> DataFrame:
    """Stream device KPIs, appending closed windows to a table partitioned by date and hour.

    A window is written once, when a valid event from any device is ``watermark`` past its end. The
    topic is consumed as a single backlog, so no event is late, but the last windows stay open.
    """
    topic = tables.get_event_topic(spark, data_dir)
    return consume_backlog(
        spark, topic, CuratedKpiSink, window=window, watermark=watermark
    ).read()


CURATED_KPI_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT *, {sql.partition_columns("window_start")} FROM ({sql.device_window_kpis("clean")})
WHERE window_end <= (SELECT max(event_ts) FROM clean) - INTERVAL '30 seconds'
"""


def kpi_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of all device windows, including open ones, and return its final state.

    There is no watermark, so ``n_events`` sums to the number of valid events. Compare the curated
    table against this snapshot when windows appear to be missing.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), KpiSnapshot
    ).read()


KPI_SNAPSHOT_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT *, {sql.partition_columns("window_start")} FROM ({sql.device_window_kpis("clean")})
"""


def late_event_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute KPIs with a two-minute watermark that drops late events.

    Messages are batched by arrival hour. Spark filters late events using the previous batch's
    watermark, so events get a grace period of one batch. Returns the closed windows.
    """
    messages = with_period_batches(tables.get_event_topic(spark, data_dir).read(), HOUR)
    sink = consume_batches(
        messages, CuratedKpiSink, window="1 minute", watermark="2 minutes"
    )
    return sink.read().drop("date", "hour")


LATE_EVENT_KPI_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, batched AS (
    SELECT *, {sql.time_bucket("1 hour", "broker_ts")} AS batch FROM events
), watermarks AS (
    SELECT batch, max(max(event_ts) FILTER (WHERE {sql.IS_CLEAN})) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) - INTERVAL '2 minutes' AS watermark
    FROM batched GROUP BY batch
), kept AS (
    SELECT * FROM batched JOIN watermarks USING (batch) WHERE {sql.IS_CLEAN}
        AND coalesce({sql.time_bucket("1 minute", "event_ts")} + INTERVAL '1 minute' > watermark, true)
)
SELECT * FROM ({sql.device_window_kpis("kept", "1 minute")})
WHERE window_end <= (SELECT max(event_ts) FROM clean) - INTERVAL '2 minutes'
"""


def kpi_upsert_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert one-minute KPIs on every batch so that late events update their windows.

    The topic is replayed in ``batches`` arrival-time intervals. Sums and counts are stored with
    each mean, so the final table does not depend on how events are split across batches.
    """
    messages = with_even_batches(
        tables.get_event_topic(spark, data_dir).read(), batches
    )
    return consume_batches(messages, MinuteKpiSink).read()


KPI_UPSERT_STREAM_SQL = (
    f"WITH {sql.TOPIC_EVENTS_CTE} {sql.device_window_kpis('clean', '1 minute')}"
)


def sliding_line_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's KPIs and alert rate over five-minute windows that slide every minute.

    Each event falls into five windows for its site and line. A window is appended once, when a
    valid event at least 30 seconds past its end arrives.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), SlidingLineKpiSink
    ).read()


SLIDING_LINE_KPI_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, placed AS (
    SELECT *, {sql.time_bucket("1 minute", "event_ts")} - to_minutes(unnest(range(5))) AS window_start
    FROM clean
)
SELECT site, line, window_start, window_start + INTERVAL '5 minutes' AS window_end,
    {sql.KPI_AGGREGATES}, {sql.count_if(sql.IS_ALERT)} AS n_alerts, n_alerts / n_events AS alert_rate
FROM placed WHERE window_end <= (SELECT max(event_ts) FROM clean) - INTERVAL '30 seconds'
GROUP BY site, line, window_start
"""


def device_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events with a one-minute gap and return KPIs per closed session.

    A session ends one minute after its last valid event, and is appended when an event at least
    30 seconds past its end arrives. Events without a device ID are excluded.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), DeviceSessionSink
    ).read()


DEVICE_SESSION_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, used AS (SELECT * FROM clean WHERE device_id IS NOT NULL)
SELECT device_id, min(event_ts) AS session_start,
    max(event_ts) + INTERVAL '60 seconds' AS session_end, {sql.KPI_AGGREGATES}
FROM ({sql.sessionize("used", "device_id")}) GROUP BY device_id, episode
HAVING session_end <= (SELECT max(event_ts) FROM used) - INTERVAL '30 seconds'
"""


def site_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily KPIs and alerts per line, with site subtotals and an overall total.

    ``level`` is 'line', 'site' or 'all', and distinguishes subtotals from groups whose site or line
    is null in the source data. Days are UTC, and ``n_devices`` is an exact distinct count.
    """
    return kpis.daily_site_line_kpis(
        filter_valid_events(tables.readings(spark, data_dir))
    )


SITE_LINE_ROLLUP_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT event_ts::DATE AS day,
    CASE grouping(site, line) WHEN 0 THEN 'line' WHEN 1 THEN 'site' ELSE 'all' END AS level,
    site, line, count(*) AS n_events, {sql.count_if(sql.IS_ALERT)} AS n_alerts,
    count(DISTINCT device_id) AS n_devices, avg(temperature_c) AS avg_temperature_c,
    max(vibration_g) AS max_vibration_g
FROM clean_readings GROUP BY day, ROLLUP (site, line)
"""
