"""Shared SQL fragments for the jobs' DuckDB queries. All timestamps are timezone-naive UTC."""

from __future__ import annotations

EVENT_COLUMNS = "device_id, event_ts, temperature_c, vibration_g, status, site, line"

IS_CLEAN = """event_ts IS NOT NULL
    AND coalesce(temperature_c > -50 AND temperature_c < 150, true)
    AND coalesce(vibration_g >= 0, true)"""
HOT = "coalesce(temperature_c > 85, false)"
IS_VIBRATING = "coalesce(vibration_g > 0.5, false)"
IS_ALERT = f"({HOT} OR {IS_VIBRATING})"
HAS_INVALID_TEMP = "coalesce(temperature_c NOT BETWEEN -50 AND 150, false)"
HAS_MISSING_KEY = "(event_ts IS NULL OR device_id IS NULL)"

KPI_AGGREGATES = """count(*) AS n_events, avg(temperature_c) AS avg_temperature_c,
    max(vibration_g) AS max_vibration_g"""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DEVICE_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(\.\d{1,3})?(Z|[+-][01]\d([0-5]\d)?)"
LENIENT_TIMESTAMP_PATTERN = (
    _DATETIME_PATTERN + r"(\.\d{1,6})?(Z|[+-][01]\d(:?[0-5]\d)?)"
)


def to_utc(column: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def time_bucket(length: str, timestamp: str) -> str:
    """Truncate a timestamp to the start of its epoch-aligned bucket."""
    return f"time_bucket(INTERVAL '{length}', {timestamp}, TIMESTAMP '1970-01-01')"


def count_if(condition: str) -> str:
    """Count the rows that match a condition, returning 0 for empty input."""
    return f"count(*) FILTER (WHERE {condition})"


def status(is_hot: str, is_vibrating: str) -> str:
    """Derive the status label from the temperature and vibration alert conditions."""
    return f"""CASE WHEN {is_hot} AND {is_vibrating} THEN 'HOT_VIB' WHEN {is_hot} THEN 'HOT'
        WHEN {is_vibrating} THEN 'VIB' ELSE 'OK' END"""


def payload_text(field: str) -> str:
    """Extract a field from the JSON ``body`` column as a string."""
    return f"json_extract_string(body, '$.{field}')"


def payload_time(field: str, pattern: str = DEVICE_TIMESTAMP_PATTERN) -> str:
    """Parse a timestamp field from ``body``, returning null if it is unparseable."""
    text = payload_text(field)
    parsed = to_utc(f"try_cast({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def payload_measure(field: str) -> str:
    """Parse a measure from ``body`` as a double, returning null if it is not numeric."""
    text = payload_text(field)
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR {text} IN ('NaN', 'Infinity', '-Infinity') THEN {text}::DOUBLE END"""


def parsed_events_cte(topic: str) -> str:
    """Build the ``events`` CTE: each topic message with its JSON ``body`` and parsed columns."""
    return f"""
decoded AS (
    SELECT * REPLACE ({to_utc("broker_ts")} AS broker_ts), try(decode(msg_value)) AS text FROM {topic}
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM decoded
), events AS MATERIALIZED (
    SELECT partition_id, msg_offset, broker_ts, msg_key, msg_value, body,
        {payload_text("device_id")} AS device_id,
        coalesce({payload_time("ts")}, {payload_time("event_ts")}) AS event_ts,
        {payload_measure("temperature_c")} AS temperature_c,
        {payload_measure("vibration_g")} AS vibration_g,
        {payload_text("status")} AS status,
        {payload_text("site")} AS site,
        {payload_text("line")} AS line
    FROM objects
)"""


def json_number(value: str) -> str:
    """Format a double as it appears in the published JSON."""
    digits = f"trim(regexp_replace({value}::VARCHAR, 'e.*|[-.]', '', 'g'), '0')"
    exponent = f"split_part(printf('%.15e', {value}), 'e', 2)::INTEGER"
    return f"""CASE WHEN isnan({value}) THEN '"NaN"'
        WHEN isinf({value}) THEN if({value} > 0, '"Infinity"', '"-Infinity"')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {digits}[1] || '.'
            || coalesce(nullif({digits}[2:], ''), '0') || 'E' || {exponent} END"""


def event_json(time_field: str) -> str:
    """Serialize the event columns as a compact JSON object, omitting null fields."""
    values = {
        "device_id": "to_json(device_id)",
        time_field: """strftime(event_ts, '"%Y-%m-%dT%H:%M:%S.%gZ"')""",
        "temperature_c": json_number("temperature_c"),
        "vibration_g": json_number("vibration_g"),
        **{name: f"to_json({name})" for name in ("status", "site", "line")},
    }
    members = ", ".join(f"""'"{name}":' || {value}""" for name, value in values.items())
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def device_window_kpis(events_table: str, length: str = "30 seconds") -> str:
    """Aggregate events into KPIs per device and tumbling window."""
    return f"""SELECT device_id, {KPI_AGGREGATES}, {time_bucket(length, "event_ts")} AS window_start,
        window_start + INTERVAL '{length}' AS window_end
    FROM {events_table} GROUP BY device_id, window_start"""


def value_runs_cte(value: str) -> str:
    """Build the ``runs`` CTE, labeling each device's consecutive equal values in ``instants``."""
    return f"""runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY device_id, {value} ORDER BY event_ts) AS run
    FROM instants
)"""


def sessionize(events_table: str, keys: str) -> str:
    """Add a session number, ``episode``, that increments after each gap of over one minute."""
    over_clause = f"OVER (PARTITION BY {keys} ORDER BY event_ts)"
    return f"""SELECT *, {count_if("after_pause")} {over_clause} AS episode FROM (
    SELECT *, event_ts > lag(event_ts) {over_clause} + INTERVAL '60 seconds' AS after_pause
    FROM {events_table}
)"""


def partition_columns(
    timestamp: str, date_alias: str = "date", hour_alias: str = "hour"
) -> str:
    """Derive the date and hour partition columns from a timestamp."""
    return f"""strftime({timestamp}, '%Y-%m-%d') AS "{date_alias}", strftime({timestamp}, '%H') AS "{hour_alias}" """


# Shared CTEs for use in a WITH clause.
TOPIC_EVENTS_CTE = f"{parsed_events_cte('sensor_events')}, clean AS (SELECT * FROM events WHERE {IS_CLEAN})"
ALERT_EVENTS_CTE = parsed_events_cte("sensor_alerts")
READINGS_CTE = f"""
readings AS (SELECT * REPLACE ({to_utc("event_ts")} AS event_ts) FROM sensor_readings),
clean_readings AS (SELECT * FROM readings WHERE {IS_CLEAN})"""
MESSAGES_CTE = f"messages AS (SELECT * REPLACE ({to_utc('broker_ts')} AS broker_ts) FROM sensor_events)"
KPIS_CTE = f"""
kpis AS (
    SELECT * REPLACE ({to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end)
    FROM curated_kpis
)"""
POINTS_CTE = f"""{KPIS_CTE}, points AS (
    SELECT device_id, window_start, avg(avg_temperature_c) AS temperature_c
    FROM kpis WHERE device_id IS NOT NULL AND isfinite(avg_temperature_c) GROUP BY ALL
)"""
COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT consumer, partition_id, arg_max(next_offset, batch_id) AS next_offset
    FROM consumer_offsets GROUP BY ALL
)"""
PUBLISHED_CTE = f"""
published AS (
    SELECT * REPLACE (
        {time_bucket("1 millisecond", "event_ts")} AS event_ts,
        printf('%.2f', temperature_c)::DOUBLE AS temperature_c,
        printf('%.3f', vibration_g)::DOUBLE AS vibration_g,
        {status(HOT, IS_VIBRATING)} AS status
    ) FROM readings
)"""
