"""Parse raw messages into typed events and serialize them back, in batch or streaming queries."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions import payload, rules
from fabpulse.functions.numbers import round_half_even
from fabpulse.functions.text import decode_utf8
from fabpulse.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, PAYLOAD_SCHEMA

KEY_CHOICES = ("device_id", "none")

# Number of decimal places that devices report for each measure.
TEMPERATURE_DECIMALS = 2
VIBRATION_DECIMALS = 3


def parse_messages(messages: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Parse each message into ``keep_cols`` followed by the event columns.

    Unparseable fields become null. ``keep_cols`` may include any message column, as well as
    ``payload`` for the original payload fields.
    """
    parsed_cols, tokens, resolved, event = _parsing_projections()
    parsed_df = (
        messages.select("*", *parsed_cols).select("*", tokens).select("*", resolved)
    )
    # Predicate pushdown inlines a projection's expressions, which would re-parse the JSON for
    # every filtered field. A generator blocks the pushdown.
    return parsed_df.select(*keep_cols, F.inline(F.array(event)))


@cache
def _parsing_projections() -> tuple[list[Column], Column, Column, Column]:
    """Build the four successive parsing projections. Cached, as each column operator calls the JVM."""
    text = F.col("msg_value").cast("string")
    lenient = payload.parse_payload(text)
    needs_strict = payload.needs_strict_parsing(lenient, F.col("msg_value"))
    strict = F.when(
        needs_strict, F.coalesce(payload.parse_json_tokens(text), F.array())
    )
    parsed_cols = [lenient.alias("_lenient"), strict.alias("_strict")]

    json_object = payload.single_object_or_null(F.col("_strict"))
    by_name = F.struct(
        *(payload.field(json_object, name).alias(name) for name in PAYLOAD_SCHEMA.names)
    )
    tokens = F.when(json_object.isNotNull(), by_name).alias("_tokens")

    strict_payload = payload.build_strict_payload(F.col("_tokens"), F.col("_lenient"))
    resolved = F.when(F.col("_strict").isNull(), F.col("_lenient"))
    resolved = resolved.when(F.col("_tokens").isNotNull(), strict_payload).alias(
        "payload"
    )

    fields = {name: F.col(f"payload.{name}") for name in EVENT_SCHEMA.names}
    fields["event_ts"] = payload.event_time(F.col("payload"))
    event = F.struct(*(column.alias(name) for name, column in fields.items()))
    return parsed_cols, tokens, resolved, event


def filter_valid_events(
    events: DataFrame, *required_cols: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return events that pass the validation rules and have no nulls in ``required_cols``."""
    return filter_not_null(events.filter(rules.is_clean(limits)), *required_cols)


def filter_alerts(
    events: DataFrame, *required_cols: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return valid events that breach the temperature or vibration alert threshold."""
    return filter_valid_events(events, *required_cols, limits=limits).filter(
        rules.is_alert(limits)
    )


def prefilter_alert_messages(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return all alert messages plus a few false positives, at far lower cost than parsing."""
    thresholds = {"temperature_c": limits.hot_c, "vibration_g": limits.vibration_g}
    return messages.filter(payload.may_exceed_limits(F.col("msg_value"), thresholds))


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``. Unlike ``dropna``, this keeps NaN."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def alert_records(
    events: DataFrame, *keep_cols: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Serialize each alert with its device ID as ``key`` and the event JSON as ``value``."""
    return filter_alerts(events, limits=limits).select(
        *keep_cols,
        F.col("device_id").alias("key"),
        payload.to_payload(*EVENT_SCHEMA.names).alias("value"),
    )


def reading_records(
    readings: DataFrame, key_by: str = "device_id", limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Serialize each reading to ``key`` and ``value`` in the device message format.

    Keying by device preserves per-device ordering; a null key balances the partitions.
    """
    if key_by not in KEY_CHOICES:
        raise ValueError(f"key_by must be one of {KEY_CHOICES}, not {key_by!r}")
    key = F.col("device_id") if key_by == "device_id" else F.lit(None).cast("string")
    value = payload.to_payload(
        "device_id",
        F.col("event_ts").alias("ts"),
        round_half_even(F.col("temperature_c"), TEMPERATURE_DECIMALS).alias(
            "temperature_c"
        ),
        round_half_even(F.col("vibration_g"), VIBRATION_DECIMALS).alias("vibration_g"),
        rules.derived_status(limits).alias("status"),
        "site",
        "line",
    )
    return readings.select(key.alias("key"), value.alias("value"))


def message_text(messages: DataFrame) -> DataFrame:
    """Decode each message's ``key`` and ``value`` as UTF-8 without further changes."""
    return messages.select(
        decode_utf8("msg_key").alias("key"), decode_utf8("msg_value").alias("value")
    )


def message_lines(messages: DataFrame, separator: str = " | ") -> DataFrame:
    """Format each message's key and value as one ``text`` column, like a console consumer."""
    parts = [
        F.coalesce(decode_utf8(name), F.lit("null"))
        for name in ("msg_key", "msg_value")
    ]
    return messages.select(
        *MESSAGE_ID_COLUMNS, F.concat_ws(separator, *parts).alias("text")
    )
