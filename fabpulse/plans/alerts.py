"""Jobs that publish, deduplicate, throttle, enrich and analyze alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.operators import alerts, arrivals, episodes, peers
from fabpulse.operators.events import (
    filter_alerts,
    filter_valid_events,
    message_text,
    parse_messages,
)
from fabpulse.operators.positions import get_committed_offsets
from fabpulse.plans import sql
from fabpulse.schemas import MEASURE_COLUMNS, MESSAGE_ID_COLUMNS
from fabpulse.sources import tables
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.storage.workspace import make_unique_path
from fabpulse.streaming.alerts import AlertPublisher, CommittingAlertPublisher
from fabpulse.streaming.branch import Branch, run
from fabpulse.streaming.merges import DedupAlertSink
from fabpulse.streaming.one_off import consume_backlog
from fabpulse.streaming.patterns import AlertCooldown, HeatThenVibrationDetector


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a keyed JSON alert for each event above the temperature or vibration threshold.

    Returns the published messages. ``key`` is the payload's device ID, and ``value`` is the full
    valid event with null fields omitted. Alerts depend on the measures, not the reported status.
    """
    base_path = make_unique_path(spark, "alerts")
    target = FolderTopic(spark, f"{base_path}/topic")
    run(
        Branch(
            AlertPublisher(target),
            tables.get_event_topic(spark, data_dir),
            f"{base_path}/checkpoint",
        )
    )
    return message_text(target.read())


ALERT_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT device_id AS key, {sql.event_json("event_ts")} AS value FROM clean WHERE {sql.IS_ALERT}
"""


def alert_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the alert job from its committed offsets and return the newly published alerts.

    Offsets come from the 'alerts' consumer in the offsets table. Expired offsets are skipped,
    partitions with no commit are read from the beginning, and each batch commits its offsets.
    """
    base_path = make_unique_path(spark, "alerts")
    target = FolderTopic(spark, f"{base_path}/topic").create()
    is_alert_consumer = F.col("consumer") == AlertPublisher.name
    commits_df = tables.consumer_offsets(spark, data_dir).filter(is_alert_consumer)
    next_batch_id = commits_df.agg(F.max("batch_id") + 1).first()[0] or 0
    publisher = CommittingAlertPublisher(
        spark, target, f"{base_path}/commits", next_batch_id
    )
    source = tables.get_event_topic(spark, data_dir)
    run(
        Branch(
            publisher,
            source,
            f"{base_path}/checkpoint",
            start=get_committed_offsets(commits_df),
        )
    )
    published_df = parse_messages(target.read(), *MESSAGE_ID_COLUMNS)
    return published_df.select(
        *MESSAGE_ID_COLUMNS, "device_id", "event_ts", *MEASURE_COLUMNS
    )


ALERT_STREAM_RESUME_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, {sql.COMMITTED_OFFSETS_CTE}
SELECT partition_id, msg_offset, device_id, event_ts, temperature_c, vibration_g
FROM clean LEFT JOIN (SELECT * FROM positions WHERE consumer = 'alerts') USING (partition_id)
WHERE {sql.IS_ALERT} AND coalesce(msg_offset >= next_offset, true)
"""


def alert_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the at-least-once alert topic into a deduplicated table with one row per alert.

    Messages with identical events are merged into one alert, with ``n_deliveries`` and the
    ``first_delivered`` time. Messages without a parseable event time are dropped.
    """
    return consume_backlog(
        spark, tables.alert_topic(spark, data_dir), DedupAlertSink
    ).read()


ALERT_TABLE_INGEST_SQL = f"""
WITH {sql.ALERT_EVENTS_CTE}
SELECT {sql.EVENT_COLUMNS}, count(*) AS n_deliveries, min(broker_ts) AS first_delivered
FROM events WHERE event_ts IS NOT NULL GROUP BY ALL
"""


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per device every five minutes, with an alert count for each.

    An alert triggers a notification if the device's last one is at least five minutes old in event
    time. Suppressed alerts do not extend the cooldown, and each counts in exactly one ``n_alerts``.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), AlertCooldown
    ).read()


ALERT_COOLDOWN_STREAM_SQL = f"""
WITH RECURSIVE {sql.TOPIC_EVENTS_CTE}, alerts AS MATERIALIZED (
    SELECT device_id, event_ts FROM clean WHERE {sql.IS_ALERT} AND device_id IS NOT NULL
), notices AS (
    SELECT device_id, min(event_ts) AS notified_at FROM alerts GROUP BY device_id
    UNION ALL
    SELECT device_id, min(event_ts) FROM notices JOIN alerts USING (device_id)
    WHERE event_ts >= notified_at + INTERVAL '5 minutes' GROUP BY device_id
)
SELECT device_id, notified_at, count(*) AS n_alerts FROM notices JOIN alerts USING (device_id)
WHERE event_ts >= notified_at AND event_ts < notified_at + INTERVAL '5 minutes' GROUP BY ALL
"""


def heat_then_vibration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overheating followed by high vibration on the same device within one minute.

    Returns one row per device and overheating timestamp, with the first high-vibration timestamp
    strictly after it and the peak measure at each.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), HeatThenVibrationDetector
    ).read()


HEAT_THEN_VIBRATION_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, heat AS (
    SELECT device_id, event_ts AS hot_ts, max(temperature_c) AS temperature_c
    FROM clean WHERE {sql.HOT} GROUP BY ALL
), shaking AS (
    SELECT device_id, event_ts AS vibration_ts, max(vibration_g) AS vibration_g
    FROM clean WHERE {sql.IS_VIBRATING} GROUP BY ALL
)
SELECT * FROM heat JOIN shaking USING (device_id)
WHERE vibration_ts > hot_ts AND vibration_ts <= hot_ts + INTERVAL '60 seconds'
QUALIFY row_number() OVER (PARTITION BY device_id, hot_ts ORDER BY vibration_ts) = 1
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize historical alerts into per-device episodes for maintenance to act on.

    An episode ends after a gap of over one minute between alerts, regardless of normal readings in
    between. Returns its start, end, alert count, and peak temperature and vibration.
    """
    return episodes.device_episodes(
        filter_alerts(tables.readings(spark, data_dir), "device_id")
    )


_DEVICE_ALERTS = f"clean_readings WHERE {sql.IS_ALERT} AND device_id IS NOT NULL"

ALERT_EPISODES_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT device_id, min(event_ts) AS episode_start, max(event_ts) AS episode_end,
    count(*) AS n_alerts, max(temperature_c) AS max_temperature_c,
    max(vibration_g) AS max_vibration_g
FROM ({sql.sessionize(_DEVICE_ALERTS, "device_id")}) GROUP BY device_id, episode
"""


def line_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each production line's alerts into incidents involving at least three devices.

    An incident ends when no device on the line alerts for over one minute. ``first_device`` is the
    first device to alert, and the starting point for root cause analysis.
    """
    alerts_df = filter_alerts(
        tables.readings(spark, data_dir), "device_id", "site", "line"
    )
    return episodes.incidents(alerts_df)


LINE_INCIDENTS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT site, line, min(event_ts) AS incident_start, max(event_ts) AS incident_end,
    count(DISTINCT device_id) AS n_devices,
    first(device_id ORDER BY event_ts, device_id) AS first_device
FROM ({sql.sessionize(_DEVICE_ALERTS, "site, line")}) WHERE site IS NOT NULL AND line IS NOT NULL
GROUP BY site, line, episode HAVING n_devices >= 3
"""


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's mean uptime between alert episodes and mean episode duration.

    Gaps of over one minute between valid readings do not count as uptime. Both means are null
    for a device that never alerted.
    """
    return episodes.reliability(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


def _episode_durations_sql(rows: str, seconds: str, count: str) -> str:
    return f"""SELECT device_id, sum(length) / 1e6 AS {seconds}, count(*) AS {count} FROM (
    SELECT device_id, epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS length
    FROM ({sql.sessionize(rows, "device_id")}) GROUP BY device_id, episode
) WHERE device_id IS NOT NULL GROUP BY device_id"""


DEVICE_RELIABILITY_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT device_id, working_seconds, n_sessions, coalesce(spent, 0) AS alert_seconds,
    coalesce(n, 0) AS n_episodes, (working_seconds - spent) / n AS seconds_between_episodes,
    spent / n AS seconds_per_episode
FROM ({_episode_durations_sql("clean_readings", "working_seconds", "n_sessions")})
LEFT JOIN ({_episode_durations_sql(_DEVICE_ALERTS, "spent", "n")}) USING (device_id)
"""


def top_alerting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten devices by alert count per site and day to prioritize maintenance.

    Ties are broken by ascending device ID, so ranks are unique. ``alert_rate`` is the fraction of
    the device's valid readings for that site and day that raised an alert.
    """
    return alerts.top_devices(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


TOP_ALERTING_DEVICES_SQL = f"""
WITH {sql.READINGS_CTE}, counts AS (
    SELECT event_ts::DATE AS day, site, device_id, count(*) AS n_events,
        {sql.count_if(sql.IS_ALERT)} AS n_alerts
    FROM clean_readings WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT day, site,
    (row_number() OVER (PARTITION BY day, site ORDER BY n_alerts DESC, device_id))::INTEGER AS rank,
    device_id, n_events, n_alerts, n_alerts / n_events AS alert_rate
FROM counts WHERE n_alerts > 0 QUALIFY rank <= 10
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 16 temperature and vibration threshold pairs against historical readings.

    Thresholds range from 80 to 95 degrees Celsius and from 300 to 1000 milli-g. Each row has the
    alert count, the number of alerting devices, and the alert rate over all valid readings.
    """
    return alerts.threshold_sweep(filter_valid_events(tables.readings(spark, data_dir)))


ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.READINGS_CTE}, limits AS (
    SELECT *, unnest([300, 500, 700, 1000]) AS vibration_limit_mg
    FROM (SELECT unnest([80, 85, 90, 95]) AS temperature_limit)
)
SELECT temperature_limit, vibration_limit_mg, count(event_ts) AS n_alerts,
    count(DISTINCT device_id) AS n_devices,
    n_alerts / (SELECT nullif(count(*), 0) FROM clean_readings) AS alert_rate
FROM limits LEFT JOIN clean_readings
    ON temperature_c > temperature_limit OR vibration_g > vibration_limit_mg / 1000
GROUP BY temperature_limit, vibration_limit_mg
"""


def alert_debounce_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports left by debounce rules that require consecutive alerts from a device.

    Returns one row per ``min_streak``, showing how much noise from isolated spikes the rule would
    remove and how many devices and alert timestamps it would still cover.
    """
    return alerts.debounce_sweep(
        filter_valid_events(tables.readings(spark, data_dir), "device_id")
    )


ALERT_DEBOUNCE_SWEEP_SQL = f"""
WITH {sql.READINGS_CTE}, instants AS (
    SELECT device_id, event_ts, bool_or({sql.IS_ALERT}) AS alerts
    FROM clean_readings WHERE device_id IS NOT NULL GROUP BY ALL
), {sql.value_runs_cte("alerts")}, streaks AS (
    SELECT device_id, count(*) AS length FROM runs WHERE alerts GROUP BY device_id, run
)
SELECT min_streak, {sql.count_if("length >= min_streak")} AS n_reports,
    count(DISTINCT device_id) FILTER (WHERE length >= min_streak) AS n_devices,
    sum(if(length >= min_streak, length, 0)) / sum(length) AS covered_share
FROM unnest([1, 2, 3, 5, 10]) AS rules(min_streak) LEFT JOIN streaks ON true GROUP BY min_streak
"""


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices that repeatedly alert together, suggesting a common cause.

    Two devices are linked if they alerted on the same line in at least three distinct 30-second
    windows. Groups are the connected components of that graph. Returns each linked device with its
    group ID (the smallest device ID in the group), the group size and its own link count.
    """
    alerts_df = filter_alerts(
        tables.readings(spark, data_dir), "device_id", "site", "line"
    )
    return peers.find_alert_groups(alerts_df)


CO_ALERT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.READINGS_CTE}, present AS (
    SELECT DISTINCT site, line, {sql.time_bucket("30 seconds", "event_ts")} AS window_start, device_id
    FROM clean_readings WHERE {sql.IS_ALERT}
), links AS MATERIALIZED (
    SELECT a.device_id, b.device_id AS other
    FROM present a JOIN present b USING (site, line, window_start)
    WHERE a.device_id <> b.device_id GROUP BY ALL HAVING count(DISTINCT window_start) >= 3
), reach AS (
    SELECT device_id, device_id AS member FROM links
    UNION
    SELECT reach.device_id, other FROM reach JOIN links ON links.device_id = member
)
SELECT device_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.device_id = reach.device_id) AS n_links
FROM reach GROUP BY device_id
"""


def alert_kpi_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each published alert with its device's latest completed KPI window (as-of join).

    The window must have ended within the ten minutes before the alert; otherwise its columns are
    null. If the window has conflicting rows, the one with the most events is used.
    """
    published_df = tables.read_published_alerts(spark, data_dir, *MESSAGE_ID_COLUMNS)
    return alerts.with_kpi_context(
        published_df.select(*MESSAGE_ID_COLUMNS, "device_id", "event_ts"),
        tables.curated_kpis(spark, data_dir),
    )


ALERT_KPI_CONTEXT_SQL = f"""
WITH {sql.ALERT_EVENTS_CTE}, {sql.KPIS_CTE}
SELECT partition_id, msg_offset, events.device_id, event_ts,
    window_end, n_events, avg_temperature_c, max_vibration_g
FROM events LEFT JOIN kpis ON events.device_id = kpis.device_id
    AND window_end BETWEEN event_ts - INTERVAL '10 minutes' AND event_ts
QUALIFY row_number() OVER (
    PARTITION BY partition_id, msg_offset ORDER BY window_end DESC, n_events DESC,
        avg_temperature_c DESC NULLS LAST, max_vibration_g DESC NULLS LAST
) = 1
"""


def alert_kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vibration peaks between the alert topic and the KPI table.

    Both derive from the same events, so a window's peak above the threshold should appear in both.
    Returns one row per mismatched device window, with ``finding`` naming the side missing the peak.
    """
    published_df = tables.read_published_alerts(spark, data_dir)
    return alerts.unmatched_vibration_peaks(
        published_df, tables.curated_kpis(spark, data_dir)
    )


ALERT_KPI_RECONCILIATION_SQL = f"""
WITH {sql.ALERT_EVENTS_CTE}, {sql.KPIS_CTE}, a AS (
    SELECT device_id, {sql.time_bucket("30 seconds", "event_ts")} AS window_start,
        max(vibration_g) AS alert_max
    FROM events WHERE event_ts IS NOT NULL AND {sql.IS_VIBRATING} GROUP BY ALL
), k AS (
    SELECT device_id, window_start, max(max_vibration_g) AS kpi_max FROM kpis GROUP BY ALL
)
SELECT coalesce(a.device_id, k.device_id) AS device_id,
    coalesce(a.window_start, k.window_start) AS window_start, alert_max, kpi_max,
    CASE WHEN kpi_max > 0.5 AND coalesce(alert_max < kpi_max, true) THEN 'alert_missing'
        WHEN alert_max IS NOT NULL AND coalesce(kpi_max < alert_max, true) THEN 'kpi_missing'
    END AS finding
FROM a FULL JOIN k
    ON a.device_id IS NOT DISTINCT FROM k.device_id AND a.window_start = k.window_start
WHERE finding IS NOT NULL
"""


def alert_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of alerts published within ten seconds, per day and site.

    Duplicate deliveries count once, using the earliest. Latency is measured from the device's
    clock, so see ``device_clock_skew`` to explain outliers.
    """
    return arrivals.alert_sla_compliance(
        tables.read_published_alerts(spark, data_dir, "broker_ts")
    )


ALERT_PUNCTUALITY_SQL = f"""
SELECT first_delivered::DATE AS day, site, count(*) AS n_alerts,
    {sql.count_if("first_delivered <= event_ts + INTERVAL '10 seconds'")} AS n_on_time,
    n_on_time / n_alerts AS on_time_share,
    floor(max(epoch_us(first_delivered) - epoch_us(event_ts)) / 1000)::BIGINT AS max_delay_ms
FROM ({ALERT_TABLE_INGEST_SQL}) GROUP BY day, site
"""
