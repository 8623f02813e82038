"""Profile and validate raw message payloads to expose issues that lenient parsing hides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions import payload, rules
from fabpulse.functions.times import LENIENT_TIME_PATTERN, parse_time
from fabpulse.operators.events import filter_not_null, parse_messages
from fabpulse.schemas import (
    EVENT_SCHEMA,
    MEASURE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PAYLOAD_SCHEMA,
    TIME_FIELDS,
)

WHOLE_MESSAGE = "*"

# Known aliases that producers use for each measure. Use ``field_usage`` to discover new ones.
MEASURE_ALIASES = {"temperature_c": ("temp_c", "Temperature_C")}


def _payload_text() -> Column:
    return F.col("msg_value").cast("string")


def _with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, the payload's JSON tokens by name, or null if it is not a complete object."""
    parsed_df = messages.withColumn(
        "fields", payload.parse_json_tokens(_payload_text())
    )
    # As in parse_messages, a generator blocks predicate pushdown to avoid re-parsing the JSON.
    return parsed_df.withColumn(
        "fields", F.explode(F.array(payload.single_object_or_null(F.col("fields"))))
    )


def field_usage(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times per top-level field and JSON type.

    Messages are pre-aggregated by payload structure, so only the few distinct structures are parsed.
    """
    structure_counts = messages.groupBy(
        payload.outline(_payload_text()).alias("msg_value")
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    return (
        _with_fields(structure_counts)
        .select("*", F.inline(payload.field_entries(F.col("fields"))))
        .groupBy(
            payload.string_value(F.col("key")).alias("field"),
            payload.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(PAYLOAD_SCHEMA.names))
    )


def time_notations(messages: DataFrame) -> DataFrame:
    """Profile the formats used in each timestamp field and count the parseable values.

    In a ``notation``, 9 stands for a digit and * for characters not expected in a timestamp.
    ``n_recoverable`` counts values that parse only with the lenient formats used by key recovery.
    """
    raw_ts = F.col("sent")
    format_mask = F.regexp_replace(
        F.translate(raw_ts, "012345678", "9" * 9), r"[^9TZ:.+ -]+", "*"
    )
    is_parseable = parse_time(raw_ts).isNotNull()
    is_recoverable = (
        ~is_parseable & parse_time(raw_ts, LENIENT_TIME_PATTERN).isNotNull()
    )
    timestamps = (
        parse_messages(messages, "payload")
        .select("payload.*")
        .unpivot("device_id", TIME_FIELDS, "field", "sent")
    )
    return (
        filter_not_null(timestamps, "sent")
        .groupBy("field", format_mask.alias("notation"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_parseable).alias("n_readable"),
            F.count_if(is_recoverable).alias("n_recoverable"),
            F.count_distinct("device_id").alias("n_devices"),
        )
    )


def recover_measures(
    messages: DataFrame,
    aliases: Mapping[str, Sequence[str]] = MEASURE_ALIASES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Recover measures sent as quoted strings or under an alias, and return the repaired events.

    ``missed_alert`` flags events that raise an alert only after recovery. Only messages with a
    missing measure are re-parsed.
    """
    is_incomplete = F.col("temperature_c").isNull() | F.col("vibration_g").isNull()
    incomplete_df = parse_messages(messages, *MESSAGE_ID_COLUMNS, "msg_value").filter(
        is_incomplete
    )

    def recover_value(measure: str) -> Column:
        names = (measure, *aliases.get(measure, ()))
        tokens = (payload.field(F.col("fields"), name) for name in names)
        return F.coalesce(measure, *map(payload.number_value, tokens))

    n_measures = sum(F.col(name).isNotNull().cast("int") for name in MEASURE_COLUMNS)
    is_alert = rules.is_clean(limits) & rules.is_alert(limits)
    return (
        _with_fields(incomplete_df)
        .withColumns({"n_parsed": n_measures, "alerted": is_alert})
        .withColumns({name: recover_value(name) for name in MEASURE_COLUMNS})
        .filter(n_measures > F.col("n_parsed"))
        .select(
            *MESSAGE_ID_COLUMNS,
            *EVENT_SCHEMA.names,
            (is_alert & ~F.col("alerted")).alias("missed_alert"),
        )
    )


def find_schema_violations(messages: DataFrame) -> DataFrame:
    """Return one row per payload schema violation, with the raw message, ``field`` and ``problem``.

    Message-level problems are 'empty' and 'malformed'; field-level problems are 'wrong_type',
    'bad_time' and 'missing'. Unknown fields and value ranges are not checked. A single-regex fast
    path accepts most messages, and only the rest are parsed.
    """
    fields = F.col("fields")
    is_empty = F.coalesce(F.length("msg_value"), F.lit(0)) == 0
    problems = {
        WHOLE_MESSAGE: F.when(is_empty, "empty").when(fields.isNull(), "malformed")
    }
    problems |= {
        name: F.when(fields.isNotNull(), _classify_field_problem(name))
        for name in PAYLOAD_SCHEMA.names
    }
    checks = [
        F.struct(F.lit(name).alias("field"), problem.alias("problem"))
        for name, problem in problems.items()
    ]
    return (
        _with_fields(messages.filter(~payload.is_plainly_valid(_payload_text())))
        .withColumns(
            {name: payload.field(fields, name) for name in PAYLOAD_SCHEMA.names}
        )
        .select(*messages.columns, F.inline(F.array(*checks)))
        .filter(F.col("problem").isNotNull())
    )


def _classify_field_problem(name: str) -> Column:
    """Return the violation type for the JSON token in column ``name``, or null if it is valid."""
    token = F.col(name)
    if name in MEASURE_COLUMNS:
        return F.when(token.isNotNull() & ~payload.is_measure(token), "wrong_type")
    text = payload.string_value(token)
    problem = F.when(token.isNotNull() & text.isNull(), "wrong_type")
    if name in TIME_FIELDS:
        problem = problem.when(text.isNotNull() & parse_time(text).isNull(), "bad_time")
    required_any_of = {"device_id": ("device_id",), "ts": TIME_FIELDS}.get(name)
    if required_any_of:
        problem = problem.when(F.coalesce(*required_any_of).isNull(), "missing")
    return problem
