"""Operational monitoring jobs for the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabpulse.operators import arrivals, topic_health
from fabpulse.operators.events import filter_valid_events
from fabpulse.plans import sql
from fabpulse.sources import tables


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.get_event_topic(spark, data_dir).read()


def _read_events_with_broker_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_topic_events(spark, data_dir, "broker_ts")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag and the number of offsets that expired before being consumed.

    Returns one row per consumer and partition. ``n_unread`` counts messages, not offsets, so offset
    gaps do not inflate it. Without a committed offset, the whole partition counts as unread.
    """
    commits = tables.consumer_offsets(spark, data_dir)
    return topic_health.compute_consumer_lag(_read_messages(spark, data_dir), commits)


CONSUMER_LAG_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.COMMITTED_OFFSETS_CTE}, offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer) FROM positions)) AS consumer FROM messages
)
SELECT consumer, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
    {sql.count_if("coalesce(msg_offset >= next_offset, true)")} AS n_unread,
    min(broker_ts) FILTER (WHERE coalesce(msg_offset >= next_offset, true)) AS oldest_unread,
    greatest(min(msg_offset) - next_offset, 0) AS n_aged_out
FROM offered LEFT JOIN positions USING (consumer, partition_id)
GROUP BY consumer, partition_id, next_offset
"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per partition and minute to show traffic peaks and partition skew.

    Byte counts cover the raw key and value; payloads are not parsed. ``share`` is the partition's
    fraction of all messages in that minute.
    """
    return topic_health.compute_throughput(_read_messages(spark, data_dir))


TOPIC_THROUGHPUT_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT *, n_messages / sum(n_messages) OVER (PARTITION BY minute_start) AS share
FROM (
    SELECT partition_id, {sql.time_bucket("1 minute", "broker_ts")} AS minute_start,
        count(*) AS n_messages,
        sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT
            AS n_bytes,
        {sql.count_if("msg_key IS NULL")} AS n_keyless
    FROM messages GROUP BY ALL
)
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition, which consumers silently skip.

    Returns one row per gap between two retained messages, with their arrival times to help date
    the data loss.
    """
    return topic_health.find_offset_gaps(_read_messages(spark, data_dir))


OFFSET_GAPS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER w - 1 AS last_missing,
    last_missing - msg_offset AS n_missing,
    broker_ts AS before_ts, lead(broker_ts) OVER w AS after_ts
FROM messages WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
"""


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of an hour's keyed messages.

    A hot key overloads its partition. Keys are compared as bytes, and the counts are exact.
    """
    return topic_health.find_hot_keys(_read_messages(spark, data_dir))


HEAVY_MESSAGE_KEYS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT hour_start, decode(msg_key) AS key, est_messages
FROM (
    SELECT {sql.time_bucket("1 hour", "broker_ts")} AS hour_start, msg_key, count(*) AS est_messages
    FROM messages WHERE msg_key IS NOT NULL GROUP BY ALL
)
QUALIFY 100 * est_messages >= sum(est_messages) OVER (PARTITION BY hour_start)
"""


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from device to broker, per site and hour.

    Latencies are whole milliseconds and can be negative if a device clock runs ahead. Each quantile
    is an observed latency with a relative rank error of at most 1/4000.
    """
    return arrivals.latency_quantiles(_read_events_with_broker_ts(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with over five seconds of clock skew, which distorts windows and the watermark.

    For each device with at least ten messages, returns the exact median delay to the broker, which
    is robust to late arrivals, and a ``clock`` status of 'ahead', 'behind' or 'ok'.
    """
    return arrivals.clock_skew(_read_events_with_broker_ts(spark, data_dir))


DEVICE_CLOCK_SKEW_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT device_id, count(*) AS n_messages,
    quantile_disc(floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000)::BIGINT, 0.5)
        AS median_delay_ms,
    CASE WHEN median_delay_ms < -5000 THEN 'ahead' WHEN median_delay_ms > 5000 THEN 'behind'
        ELSE 'ok' END AS clock
FROM events WHERE NOT {sql.HAS_MISSING_KEY} GROUP BY device_id HAVING count(*) >= 10
"""


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of valid events that each of six watermark delays would drop as late.

    Assumes ten-second micro-batches. An event is late if the maximum event time in earlier batches,
    minus the delay, is at or past the end of its 30-second window.
    """
    return arrivals.late_events_by_delay(
        filter_valid_events(_read_events_with_broker_ts(spark, data_dir))
    )


# Each valid event with its micro-batch, its window and the maximum event times of earlier batches.
_ARRIVALS = f"""{sql.TOPIC_EVENTS_CTE}, batched AS (
    SELECT *, {sql.time_bucket("10 seconds", "broker_ts")} AS batch,
        {sql.time_bucket("30 seconds", "event_ts")} + INTERVAL '30 seconds' AS window_end,
        struct_pack(event_ts, known := device_id IS NOT NULL, device_id) AS sighting
    FROM clean
), seen AS (
    SELECT batch, max(max(sighting)) OVER earlier AS leader,
        max(max(least(event_ts, broker_ts))) OVER earlier AS credible
    FROM batched GROUP BY batch
    WINDOW earlier AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), arrivals AS (SELECT * FROM batched JOIN seen USING (batch))"""

WATERMARK_SIZING_SQL = f"""
WITH {_ARRIVALS}, overdue AS (
    SELECT epoch_us(leader.event_ts) - epoch_us(window_end) AS micros FROM arrivals
)
SELECT *, n_late / nullif(n_events, 0) AS late_share
FROM (
    SELECT delay_seconds, (SELECT count(*) FROM overdue) AS n_events,
        (SELECT count(*) FROM overdue WHERE micros >= delay_seconds * 1000000::BIGINT) AS n_late
    FROM unnest([0, 30, 60, 120, 600, 3600]) AS delays(delay_seconds)
)
"""


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose fast clocks close windows early, and count the events dropped as a result.

    Assumes the default trigger, window and watermark. Correcting these devices' clocks would save
    ``n_lost`` events without increasing the watermark delay.
    """
    return arrivals.late_events_from_clock_skew(
        filter_valid_events(_read_events_with_broker_ts(spark, data_dir))
    )


FAST_CLOCK_LOSSES_SQL = f"""
WITH {_ARRIVALS}
SELECT leader.device_id, count(*) AS n_lost, min(batch) AS first_loss, max(batch) AS last_loss
FROM (SELECT *, window_end + INTERVAL '30 seconds' AS closes_at FROM arrivals)
WHERE credible < closes_at AND closes_at <= leader.event_ts GROUP BY ALL
"""


def dedup_horizon_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated events that deduplication would miss at each state retention horizon.

    Returns one row per horizon, from one second to six hours. Use it to decide whether
    deduplication within a watermark is enough, or a table lookup is needed as in
    ``dedup_event_stream``.
    """
    return arrivals.duplicates_beyond_horizon(
        filter_valid_events(_read_events_with_broker_ts(spark, data_dir))
    )


DEDUP_HORIZON_SIZING_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, repeated AS (
    SELECT max(broker_ts) - min(broker_ts) AS span
    FROM clean GROUP BY {sql.EVENT_COLUMNS} HAVING count(*) > 1
)
SELECT *, n_missed / nullif(n_repeated, 0) AS missed_share
FROM (
    SELECT horizon_seconds, (SELECT count(*) FROM repeated) AS n_repeated,
        (SELECT count(*) FROM repeated WHERE span > to_seconds(horizon_seconds)) AS n_missed
    FROM unnest([1, 10, 60, 600, 3600, 21600]) AS horizons(horizon_seconds)
)
"""


def device_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose messages lack the device key or span partitions, which breaks ordering.

    Returns one row per device. ``n_foreign_key`` counts messages keyed by another ID, such as a
    gateway's, and ``main_share`` is the fraction sent to the device's most used partition.
    """
    events = tables.read_topic_events(spark, data_dir, "msg_key", "partition_id")
    return topic_health.audit_key_partitioning(events)


DEVICE_KEY_AUDIT_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT device_id, count(*) AS n_messages, {sql.count_if("msg_key IS NULL")} AS n_keyless,
    {sql.count_if("msg_key <> encode(device_id)")} AS n_foreign_key,
    count(DISTINCT partition_id) AS n_partitions, max(in_partition) / count(*) AS main_share
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, partition_id) AS in_partition FROM events)
WHERE device_id IS NOT NULL GROUP BY device_id
"""
