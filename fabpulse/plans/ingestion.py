"""Jobs that publish messages to topics and consume messages from them."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import LATEST
from fabpulse.operators.events import message_lines, message_text, reading_records
from fabpulse.plans import sql
from fabpulse.schemas import MESSAGE_ID_COLUMNS
from fabpulse.sources import tables
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.sources.replay import Throttle
from fabpulse.storage.workspace import make_unique_path
from fabpulse.streaming.appends import CleanEventSink, MessageTextSink
from fabpulse.streaming.branch import Branch, batch_by_batch, run
from fabpulse.streaming.console import MessagePrinter
from fabpulse.streaming.deliveries import DeliveryLog
from fabpulse.streaming.merges import DedupEventSink
from fabpulse.streaming.one_off import consume_backlog

READER_ATTACHED_AT = datetime(2026, 3, 16, tzinfo=UTC)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message in the event topic into a typed event, with nulls for unparseable fields.

    Malformed messages are kept and do not fail the job. If a value is not exactly one JSON object,
    all seven event columns are null; a measure of the wrong type nulls only that column. Event time
    comes from ``ts``, falling back to ``event_ts``, in ISO format with up to three fractional
    digits and an offset of Z, +HH or +HHmm.
    """
    return tables.read_topic_events(spark, data_dir, *MESSAGE_ID_COLUMNS)


PARSE_EVENTS_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE} SELECT partition_id, msg_offset, {sql.EVENT_COLUMNS} FROM events
"""


def clean_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events that pass validation, which are the input for alerts and KPIs.

    Each event is appended once on arrival. Duplicates, late events and events without a device ID
    are all kept.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), CleanEventSink
    ).read()


CLEAN_EVENT_STREAM_SQL = (
    f"WITH {sql.TOPIC_EVENTS_CTE} SELECT {sql.EVENT_COLUMNS} FROM clean"
)


def dedup_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events into a deduplicated table.

    Events are duplicates if all seven parsed columns match, regardless of message key, payload
    formatting or arrival time.
    """
    return consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), DedupEventSink
    ).read()


DEDUP_EVENT_STREAM_SQL = (
    f"WITH {sql.TOPIC_EVENTS_CTE} SELECT DISTINCT {sql.EVENT_COLUMNS} FROM clean"
)


def publish_readings(
    spark: SparkSession, data_dir: str, key_by: str = "device_id"
) -> DataFrame:
    """Publish historical readings in the device payload format and return the messages as text.

    Readings are not filtered. Measures are rounded as on the devices, and the status is derived
    before rounding. ``key_by`` is 'device_id' or 'none'.
    """
    topic = FolderTopic(spark, make_unique_path(spark, "published"))
    topic.publish(reading_records(tables.readings(spark, data_dir), key_by))
    return message_text(topic.read())


PUBLISH_READINGS_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.PUBLISHED_CTE}
SELECT device_id AS key, {sql.event_json("ts")} AS value FROM published
"""


def topic_tail(spark: SparkSession, data_dir: str, printing: bool = False) -> DataFrame:
    """Tail the event topic as text, printing five messages per batch if ``printing`` is set.

    Messages are not parsed or truncated, so the output shows exactly what a faulty producer sent.
    Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    topic = tables.get_event_topic(spark, data_dir)
    base_dir = make_unique_path(spark, "tail")
    text_sink = MessageTextSink(spark, f"{base_dir}/output")
    sinks = [text_sink, MessagePrinter()] if printing else [text_sink]
    run(*(Branch(sink, topic, f"{base_dir}/checkpoints/{sink.name}") for sink in sinks))
    return text_sink.read()


# Matches one valid hex-encoded UTF-8 byte sequence.
_UTF8_SEQUENCE = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).[89AB]."
    "|(?:F0[9AB]|F48|F[1-3][89AB]).[89AB].[89AB]."
)


def _decode_text_sql(column: str) -> str:
    hex_sequences = f"regexp_extract_all(hex({column}), '{_UTF8_SEQUENCE}|..')"
    decoded_chars = f"[coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN {hex_sequences}]"
    return f"coalesce(try(decode({column})), array_to_string({decoded_chars}, ''))"


TOPIC_TAIL_SQL = f"""
SELECT {_decode_text_sql("msg_key")} AS key, {_decode_text_sql("msg_value")} AS value FROM sensor_events
"""


def alert_topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alert topic from the earliest to the latest offset as ``key | value`` lines.

    Returns one ``text`` row per message, with its partition and offset. A missing key is rendered
    as 'null'.
    """
    return message_lines(tables.alert_topic(spark, data_dir).read())


ALERT_TOPIC_DUMP_SQL = f"""
SELECT partition_id, msg_offset,
    coalesce({_decode_text_sql("msg_key")}, 'null') || ' | ' || {_decode_text_sql("msg_value")} AS text
FROM sensor_alerts
"""


def start_from_latest(
    spark: SparkSession,
    data_dir: str,
    start: str = LATEST,
    attached_at: datetime = READER_ATTACHED_AT,
) -> DataFrame:
    """Start a new consumer partway through the event topic and count messages skipped and read.

    By default, the consumer starts after each partition's last message as of ``attached_at``.
    Returns one row per partition, with the offset range the stream actually delivered.
    """
    topic = FolderTopic(
        spark, tables.get_event_topic(spark, data_dir).uri, as_of=attached_at
    )
    delivered = consume_backlog(spark, topic, DeliveryLog, start).read()
    n_read = F.coalesce("n_messages", F.lit(0))
    return (
        topic.read()
        .groupBy("partition_id")
        .count()
        .join(delivered, "partition_id", "left")
        .select(
            "partition_id",
            (F.col("count") - n_read).alias("n_skipped"),
            n_read.alias("n_read"),
            "first_offset",
            "last_offset",
        )
    )


START_FROM_LATEST_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_id, {sql.count_if("skipped")} AS n_skipped, {sql.count_if("NOT skipped")} AS n_read,
    min(msg_offset) FILTER (WHERE NOT skipped) AS first_offset,
    max(msg_offset) FILTER (WHERE NOT skipped) AS last_offset
FROM (
    SELECT *, coalesce(msg_offset <= max(msg_offset) FILTER (WHERE broker_ts < '2026-03-16')
        OVER (PARTITION BY partition_id), false) AS skipped
    FROM messages
)
GROUP BY partition_id
"""


def throttled_catch_up(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Consume the event topic backlog in batches of at most ``cap`` messages.

    ``cap`` defaults to a quarter of the backlog. Returns delivery statistics per partition, with
    the batch count and the largest batch size. Only the last batch can be smaller than ``cap``.
    """
    topic = tables.get_event_topic(spark, data_dir)
    base_dir = make_unique_path(spark, "catch_up")
    cap = cap or max(1, math.ceil(topic.read().count() / 4))
    throttle = Throttle(spark, topic, f"{base_dir}/throttle", cap)
    log = DeliveryLog(spark, f"{base_dir}/output")
    with batch_by_batch(
        [Branch(log, throttle.topic, f"{base_dir}/checkpoint")]
    ) as consume:
        throttle.catch_up(consume)
    batch_stats = F.struct(
        F.count("*").alias("n_batches"), F.max("n_messages").alias("largest_batch")
    )
    delivered = log.read()
    return delivered.withColumn(
        "sizes", log.batch_sizes().agg(batch_stats).scalar()
    ).select(*delivered.columns, "sizes.*")


THROTTLED_CATCH_UP_SQL = """
SELECT partition_id, count(*) AS n_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    ceil(sum(count(*)) OVER () / ceil(sum(count(*)) OVER () / 4))::BIGINT AS n_batches,
    ceil(sum(count(*)) OVER () / 4)::BIGINT AS largest_batch
FROM sensor_events GROUP BY partition_id
"""
