"""Data quality jobs: summaries, quarantine, validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabpulse.functions.times import HOUR
from fabpulse.operators import payload_checks, quality
from fabpulse.plans import sql
from fabpulse.schemas import (
    MEASURE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PAYLOAD_SCHEMA,
    TIME_FIELDS,
)
from fabpulse.sources import tables
from fabpulse.sources.replay import Replay, with_period_batches
from fabpulse.storage.workspace import materialize, make_unique_path, read_folder
from fabpulse.streaming.drills import crash_and_recover
from fabpulse.streaming.one_off import consume_backlog
from fabpulse.streaming.quality import QualityGate

_SUMMARY_COUNTS = ("rows", "out_of_range_temp", "missing_key")
_SUMMARY_COUNTS_SQL = f"""count(*) AS "rows", {sql.count_if(sql.HAS_INVALID_TEMP)} AS out_of_range_temp,
    {sql.count_if(sql.HAS_MISSING_KEY)} AS missing_key"""


def dq_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log event and fault counts for every batch of the unfiltered stream and return the totals.

    ``rows`` counts all messages, including unparseable ones. An event can count toward both
    ``out_of_range_temp`` and ``missing_key`` (no timestamp or no device ID).
    """
    quality_gate = consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), QualityGate
    )
    return quality_gate.totals().select(*_SUMMARY_COUNTS)


DQ_SUMMARY_STREAM_SQL = (
    f"WITH {sql.TOPIC_EVENTS_CTE} SELECT {_SUMMARY_COUNTS_SQL} FROM events"
)


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return events with an out-of-range temperature or a missing key.

    Events are stored as parsed, under their ``reason``. An event that fails both checks appears
    once per reason, and an unparseable message becomes a 'missing_key' row of nulls.
    """
    quality_gate = consume_backlog(
        spark, tables.get_event_topic(spark, data_dir), QualityGate
    )
    return quality_gate.quarantined().drop("run", "batch")


QUARANTINE_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT 'invalid_temp' AS reason, {sql.EVENT_COLUMNS} FROM events WHERE {sql.HAS_INVALID_TEMP}
UNION ALL SELECT 'missing_key', {sql.EVENT_COLUMNS} FROM events WHERE {sql.HAS_MISSING_KEY}
"""


def dq_batch_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the quality job before its last commit, restart it, and audit every hourly batch.

    Returns each batch's summary with its quarantined row counts. Writes are idempotent, so the
    counts match and there is one row per batch even though the last batch is written twice.
    """
    base_dir = make_unique_path(spark, "dq_drill")
    messages = with_period_batches(tables.get_event_topic(spark, data_dir).read(), HOUR)
    replay = Replay(spark, f"{base_dir}/replay").enqueue(messages)
    quality_gate = crash_and_recover(
        spark, replay, f"{base_dir}/output", f"{base_dir}/checkpoint"
    )
    stored_count_columns = ("invalid_temp_stored", "missing_key_stored")
    return quality_gate.audit().select(
        "epoch_id", *_SUMMARY_COUNTS, *stored_count_columns
    )


DQ_BATCH_RETRY_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT row_number() OVER (ORDER BY min(broker_ts)) - 1 AS epoch_id, {_SUMMARY_COUNTS_SQL},
    out_of_range_temp AS invalid_temp_stored, missing_key AS missing_key_stored
FROM events GROUP BY {sql.time_bucket("1 hour", "broker_ts")}
"""


def event_fate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by hour and outcome, including those that are neither valid nor quarantined.

    The ``fate`` column is 'clean' or the first validation rule that fails. Boundary temperatures
    and negative vibrations fail validation but match no quarantine rule, so they are silently
    dropped by the pipeline.
    """
    return quality.count_hourly_outcomes(tables.read_messages(spark, data_dir))


EVENT_FATE_AUDIT_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT {sql.time_bucket("1 hour", "broker_ts")} AS hour_start,
    CASE WHEN event_ts IS NULL THEN 'no_time' WHEN {sql.HAS_INVALID_TEMP} THEN 'invalid_temp'
        WHEN temperature_c IN (-50, 150) THEN 'boundary_temp'
        WHEN vibration_g < 0 THEN 'negative_vibration' ELSE 'clean' END AS fate,
    {sql.HAS_INVALID_TEMP} OR {sql.HAS_MISSING_KEY} AS quarantined, count(*) AS n_messages
FROM events GROUP BY ALL
"""


def missing_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing device IDs and timestamps, and write the events partitioned by ``recovered``.

    The device ID is taken from the message key. The timestamp is reparsed allowing microseconds and
    +HH:mm offsets, falling back to the broker timestamp; ``time_source`` records which was used.
    """
    events = quality.recover_missing_keys(tables.read_messages(spark, data_dir))
    output_dir = make_unique_path(spark, "recovery")
    events.write.partitionBy("recovered").parquet(output_dir)
    return read_folder(spark, output_dir, events.schema).select(
        *MESSAGE_ID_COLUMNS,
        "device_id",
        "event_ts",
        "time_source",
        *MEASURE_COLUMNS,
        "recovered",
    )


MISSING_KEY_RECOVERY_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, broken AS (
    SELECT *, coalesce(device_id, decode(msg_key)) AS device, coalesce(
        {sql.payload_time("ts", sql.LENIENT_TIMESTAMP_PATTERN)}, {sql.payload_time("event_ts", sql.LENIENT_TIMESTAMP_PATTERN)}
    ) AS reparsed
    FROM events WHERE {sql.HAS_MISSING_KEY}
)
SELECT partition_id, msg_offset, device AS device_id,
    coalesce(event_ts, reparsed, broker_ts) AS event_ts,
    CASE WHEN event_ts IS NOT NULL THEN 'payload' WHEN reparsed IS NOT NULL THEN 'reparsed'
        ELSE 'broker' END AS time_source,
    temperature_c, vibration_g,
    device IS NOT NULL AND coalesce(temperature_c, vibration_g) IS NOT NULL AS recovered
FROM broken
"""


def measure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover measures sent as strings or under an alias, and flag the resulting missed alerts.

    Returns one row per message with a recovered measure. Values that already parsed successfully
    are never overwritten.
    """
    return payload_checks.recover_measures(tables.read_messages(spark, data_dir))


def _recovered_measure_sql(measure: str) -> str:
    number_pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
    candidates = map(
        sql.payload_text, (measure, *payload_checks.MEASURE_ALIASES.get(measure, ()))
    )
    values = (
        f"if(regexp_full_match({text}, '{number_pattern}'), {text}::DOUBLE, NULL)"
        for text in candidates
    )
    return f"coalesce({measure}, {', '.join(values)}) AS {measure}"


MEASURE_RECOVERY_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, restored AS (
    SELECT * REPLACE ({", ".join(map(_recovered_measure_sql, MEASURE_COLUMNS))}),
        list_count([temperature_c, vibration_g]) AS n_parsed, {sql.IS_CLEAN} AND {sql.IS_ALERT} AS alerted
    FROM events
)
SELECT partition_id, msg_offset, {sql.EVENT_COLUMNS},
    {sql.IS_CLEAN} AND {sql.IS_ALERT} AND NOT alerted AS missed_alert
FROM restored WHERE list_count([temperature_c, vibration_g]) > n_parsed
"""


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all payload schema violations and write the raw messages to a rejects directory.

    Returns one row per message and ``field``, where ``problem`` is 'missing', 'wrong_type' or
    'bad_time'. For the field '*' it is 'empty' or 'malformed'. The parser tolerates all of these.
    """
    violations = payload_checks.find_schema_violations(
        tables.read_messages(spark, data_dir)
    )
    return materialize(violations, make_unique_path(spark, "rejects")).select(
        *MESSAGE_ID_COLUMNS, "field", "problem"
    )


def _field_problem_sql(name: str) -> str:
    def json_type_sql(field: str) -> str:
        return f"coalesce(json_type(body, '$.{field}'), 'NULL')"

    if name in MEASURE_COLUMNS:
        cases = {"wrong_type": f"{json_type_sql(name)} <> 'NULL' AND {name} IS NULL"}
    else:
        cases = {"wrong_type": f"{json_type_sql(name)} NOT IN ('NULL', 'VARCHAR')"}
    if name in TIME_FIELDS:
        cases["bad_time"] = (
            f"{json_type_sql(name)} = 'VARCHAR' AND {sql.payload_time(name)} IS NULL"
        )
    if name == "device_id":
        cases["missing"] = f"{json_type_sql(name)} = 'NULL'"
    if name == "ts":
        cases["missing"] = (
            f"{json_type_sql('ts')} = 'NULL' AND {json_type_sql('event_ts')} = 'NULL'"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in cases.items()
    )
    return f"""SELECT partition_id, msg_offset, '{name}', CASE {when_clauses} END
        FROM events WHERE body IS NOT NULL"""


PAYLOAD_VALIDATION_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT * FROM (
    SELECT partition_id, msg_offset, '*' AS field,
        if(octet_length(msg_value) > 0, 'malformed', 'empty') AS problem
    FROM events WHERE body IS NULL
    UNION ALL {" UNION ALL ".join(map(_field_problem_sql, PAYLOAD_SCHEMA.names))}
) WHERE problem IS NOT NULL
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types producers send, to detect schema drift from new firmware.

    Returns one row per top-level field name and JSON type in well-formed objects, with its message
    count, first and last arrival time, and whether the field is in the payload schema.
    """
    return payload_checks.field_usage(tables.read_messages(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}, sent AS (
    SELECT broker_ts, unnest(json_keys(body)) AS field, unnest(json_type(body, '$.*')) AS kind
    FROM events
)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS n_messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    field IN {tuple(PAYLOAD_SCHEMA.names)} AS in_schema
FROM sent GROUP BY ALL
"""


def time_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats producers use and which of them fail to parse.

    Returns one row per timestamp field and ``notation``, with message and device counts.
    """
    return payload_checks.time_notations(tables.read_messages(spark, data_dir))


def _sent_times_sql(field: str) -> str:
    return f"""SELECT device_id, '{field}' AS field, {sql.payload_text(field)} AS sent,
        {sql.payload_time(field)} AS parsed, {sql.payload_time(field, sql.LENIENT_TIMESTAMP_PATTERN)} AS reparsed
    FROM events"""


TIME_FORMAT_USAGE_SQL = f"""
WITH {sql.TOPIC_EVENTS_CTE}
SELECT field,
    regexp_replace(regexp_replace(sent, '[0-9]', '9', 'g'), '[^9TZ:.+ -]+', '*', 'g') AS notation,
    count(*) AS n_messages, count(parsed) AS n_readable,
    count(reparsed) - count(parsed) AS n_recoverable, count(DISTINCT device_id) AS n_devices
FROM ({" UNION ALL ".join(map(_sent_times_sql, TIME_FIELDS))}) WHERE sent IS NOT NULL GROUP BY ALL
"""


def reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile historical readings by column and day: null counts, distinct counts and ranges.

    Readings are unfiltered, and those without a timestamp have a null ``day``. Distinct counts are
    exact, and ranges cover the finite values of the two measures.
    """
    return quality.compute_daily_profile(tables.readings(spark, data_dir))


def _column_profile_sql(name: str) -> str:
    finite_value = (
        f"if(isfinite({name}), {name}, NULL)"
        if name in MEASURE_COLUMNS
        else "NULL::DOUBLE"
    )
    return f"""
SELECT event_ts::DATE AS day, '{name}' AS column_name, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
    min({finite_value}) AS min_value, max({finite_value}) AS max_value
FROM readings GROUP BY day"""


READING_PROFILE_SQL = f"""
WITH {sql.READINGS_CTE} {" UNION ALL ".join(map(_column_profile_sql, sql.EVENT_COLUMNS.split(", ")))}
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that share a device ID and timestamp but have different values.

    Exact duplicates count as one version. Returns the keys with two or more versions, with their
    row count, version count and range of finite temperatures.
    """
    return quality.find_conflicting_readings(tables.readings(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""
WITH {sql.READINGS_CTE}
SELECT device_id, event_ts, count(*) AS n_rows,
    count(DISTINCT (temperature_c, vibration_g, status, site, line)) AS n_versions,
    min(temperature_c) FILTER (WHERE isfinite(temperature_c)) AS min_temperature_c,
    max(temperature_c) FILTER (WHERE isfinite(temperature_c)) AS max_temperature_c
FROM readings WHERE NOT {sql.HAS_MISSING_KEY} GROUP BY ALL HAVING n_versions >= 2
"""


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined events by site and device, counting each event once.

    Retried batches write duplicates, and an event can be quarantined for both reasons. ``n_rows``
    counts stored rows; the other counts are of distinct events.
    """
    return quality.summarize_quarantine(tables.quarantined_events(spark, data_dir))


QUARANTINE_TRIAGE_SQL = f"""
SELECT site, device_id, count(*) AS n_rows, count(DISTINCT event) AS n_events,
    count(DISTINCT event) FILTER (WHERE reason = 'invalid_temp') AS n_invalid_temp,
    count(DISTINCT event) FILTER (WHERE reason = 'missing_key') AS n_missing_key,
    n_invalid_temp + n_missing_key
        - count(DISTINCT event) FILTER (WHERE reason IN ('invalid_temp', 'missing_key')) AS n_both,
    {sql.to_utc("max(written_at)")} AS last_written
FROM (SELECT *, ({sql.EVENT_COLUMNS}) AS event FROM quarantined_events) GROUP BY site, device_id
"""


def dq_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fault rates from the quality log, deduplicating retried batches.

    Batches are keyed by ``run_id`` and ``epoch_id``, and only the latest attempt is kept. Rates are
    null for an hour whose batches were all empty.
    """
    return quality.compute_hourly_fault_rates(tables.read_quality_log(spark, data_dir))


DQ_RATE_TREND_SQL = f"""
WITH attempts AS (
    SELECT {sql.to_utc("written_at")} AS written, n_rows AS seen,
        coalesce(out_of_range_temp, 0) AS invalid, coalesce(missing_key, 0) AS missing
    FROM dq_summaries
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch_id ORDER BY written DESC, seen DESC, invalid DESC, missing DESC
    ) = 1
)
SELECT {sql.time_bucket("1 hour", "written")} AS hour_start, count(*) AS n_batches,
    sum(seen)::BIGINT AS n_rows, sum(invalid)::BIGINT AS out_of_range_temp,
    sum(missing)::BIGINT AS missing_key, out_of_range_temp / nullif(n_rows, 0) AS out_of_range_rate,
    missing_key / nullif(n_rows, 0) AS missing_key_rate
FROM attempts GROUP BY hour_start
"""


def quarantine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily fault counts in the quality log with quarantined row counts.

    A negative ``surplus`` means that events were logged as invalid but not stored for review.
    """
    quarantined_events = tables.quarantined_events(spark, data_dir)
    return quality.reconcile_quarantine(
        tables.read_quality_log(spark, data_dir), quarantined_events
    )


QUARANTINE_RECONCILIATION_SQL = f"""
WITH hours AS ({DQ_RATE_TREND_SQL}), entries (written, reason, logged, kept) AS (
    SELECT hour_start, 'invalid_temp', out_of_range_temp, 0 FROM hours
    UNION ALL SELECT hour_start, 'missing_key', missing_key, 0 FROM hours
    UNION ALL SELECT {sql.to_utc("written_at")}, reason, 0, 1 FROM quarantined_events
)
SELECT written::DATE AS day, reason, sum(logged)::BIGINT AS n_logged, sum(kept)::BIGINT AS n_stored,
    n_stored - n_logged AS surplus
FROM entries GROUP BY day, reason
"""
