"""Generate a small synthetic test dataset with a high density of edge cases.

Timestamps fall on a coarse grid with up to a millisecond of jitter, so gaps of exactly one minute
and events exactly on a window boundary are common. Some predate the Unix epoch. Each table is a
directory of several unsorted Parquet files.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fabpulse.schemas import COMMITTED_OFFSET_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from fabpulse.sources.tables import (
    QUALITY_LOG_SCHEMA,
    QUARANTINED_EVENT_SCHEMA,
    STORED_KPI_SCHEMA,
)
from tests.builders import INF, NAN, make_arrow_table, format_timestamp

SCHEMAS = {
    "sensor_events": MESSAGE_SCHEMA,
    "sensor_alerts": MESSAGE_SCHEMA,
    "consumer_offsets": COMMITTED_OFFSET_SCHEMA,
    "sensor_readings": EVENT_SCHEMA,
    "curated_kpis": STORED_KPI_SCHEMA,
    "quarantined_events": QUARANTINED_EVENT_SCHEMA,
    "dq_summaries": QUALITY_LOG_SCHEMA,
}

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
DEVICES = ["flood", "stuck", "a", "A", "a ", "", None, "～", "\U0001f527"]
EDGE_CASE_TEMPERATURES = [
    None,
    NAN,
    INF,
    -50.0,
    150.0,
    149.999,
    85.0,
    85.004,
    -999.0,
    2.675,
    0.125,
    -0.0,
]
EDGE_CASE_VIBRATIONS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.5,
    0.5004,
    -0.1,
    -0.0004,
    0.0001,
    12345678.5,
]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HISTORY_MIDNIGHT = datetime(2026, 3, 7, tzinfo=UTC)
TOPIC_MIDNIGHT = datetime(2026, 3, 16, tzinfo=UTC)

# Deliberately corrupted message values.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"17",
    b"[{}]",
    b'{"device_id":"a"',
    b"\xe2\x82 \xff",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate all seven edge-case tables and write them to `data_dir`."""
    rng = Random(seed)
    history = _generate_readings(rng, HISTORY_MIDNIGHT)
    events = _topic(
        rng, _generate_readings(rng, TOPIC_MIDNIGHT), TOPIC_MIDNIGHT, MALFORMED_PAYLOADS
    )
    alerts = _topic(
        rng, rng.choices(history, k=400), HISTORY_MIDNIGHT, MALFORMED_PAYLOADS[1:]
    )
    microsecond = timedelta(microseconds=1)
    shifted_readings = [
        (row[0], row[1] + microsecond, *row[2:]) for row in history[:90] if row[1]
    ]
    write_tables(
        data_dir,
        sensor_events=events,
        sensor_alerts=alerts,
        consumer_offsets=_commits(rng, events),
        sensor_readings=history + shifted_readings,
        curated_kpis=_generate_kpis(rng),
        quarantined_events=[
            (
                *row,
                rng.choice(["invalid_temp", "missing_key", "other"]),
                _generate_timestamp(rng),
            )
            for row in rng.choices(history[:60], k=150)
        ],
        dq_summaries=[
            (rng.randrange(3), rng.randrange(12), rng.choice([0, 0, 5, 9]))
            + (
                rng.choice([None, 0, 2]),
                rng.choice([None, 0, 3]),
                _generate_timestamp(rng),
            )
            for _ in range(120)
        ],
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> None:
    """Write each table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = make_arrow_table(tables.get(name, [])[part::3], schema)
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _generate_timestamp(rng: Random) -> datetime:
    return HISTORY_MIDNIGHT + timedelta(minutes=30 * rng.randrange(-4, 4))


def _maybe_edge_case(rng: Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_readings(rng: Random, midnight: datetime) -> list[tuple]:
    rows = []
    for device in DEVICES:
        gaps = (
            [0, 5, 5, 5, 10]
            if device == "flood"
            else [0, 5, 10, 10, 15, 30] * 4 + [60, 300]
        )
        time_ranges = [(midnight, 40), (EPOCH, 3 if device in ("flood", "a") else 0)]
        for midpoint, minutes in time_ranges:
            seconds = -60 * minutes
            while seconds < 60 * minutes:
                jitter = timedelta(milliseconds=rng.choice([0, 0, 0, 0, 1, -1]))
                rows.append(
                    _generate_reading(
                        rng, device, midpoint + timedelta(seconds=seconds) + jitter
                    )
                )
                seconds += rng.choice(gaps)
    rows += rng.choices(rows, k=100) + [rows[50]] * 40
    rng.shuffle(rows)
    return rows


def _generate_reading(rng: Random, device: str | None, event_ts: datetime) -> tuple:
    temperature = _maybe_edge_case(
        rng, round(rng.gauss(81, 4), 3), EDGE_CASE_TEMPERATURES
    )
    return (
        device,
        None if rng.random() < 0.02 else event_ts,
        77.7 if device == "stuck" else temperature,
        _maybe_edge_case(rng, round(rng.uniform(0.05, 0.56), 4), EDGE_CASE_VIBRATIONS),
        _maybe_edge_case(rng, "OK", [None, "", "ok", "HOT", 'tab\t"quote" \\ ü']),
        _maybe_edge_case(rng, "fab1", [None, "FAB1", "fab2", ""]),
        _maybe_edge_case(rng, "L1" if device in DEVICES[:5] else "L2", [None, "L3"]),
    )


def _generate_payload(rng: Random, row: tuple) -> bytes:
    fields = dict(zip(EVENT_SCHEMA.names, row))
    if event_ts := fields.pop("event_ts"):
        local_ts = event_ts.astimezone(timezone(timedelta(hours=5, minutes=45)))
        iso_with_offset = local_ts.isoformat(timespec="milliseconds")
        iso_with_micros = f"{event_ts:%Y-%m-%dT%H:%M:%S.%f}Z"
        ts_variants = [
            iso_with_offset,
            iso_with_offset[:-3] + "45",
            iso_with_micros,
            "soon",
            17,
        ]
        fields[_maybe_edge_case(rng, "ts", ["event_ts"])] = _maybe_edge_case(
            rng, format_timestamp(event_ts), ts_variants
        )
    fields |= _maybe_edge_case(
        rng,
        {},
        [
            {"device_id": 7},
            {"temperature_c": "90.5"},
            {"vibration_g": "NaN"},
            {"site": True},
        ]
        + [{"probe": {"temperature_c": 99}}, {"Site": []}, {"temperature_c": [90]}],
    )
    payload = {k: v for k, v in fields.items() if v is not None or rng.random() < 0.5}
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()


def _topic(
    rng: Random, rows: list[tuple], midnight: datetime, malformed_payloads: list
) -> list[tuple]:
    """Generate topic messages whose arrival times are not monotonic in offset. Partition 7 starts late."""
    produced = [(midnight, None, value) for value in malformed_payloads]
    for row in rows:
        ts = (
            row[1]
            if row[1] and row[1].year > 1970
            else midnight - timedelta(minutes=50)
        )
        default_delay = {"a": 6.0, "A": -5.001}.get(
            row[0], rng.randrange(900) / 1000 + 1e-6
        )
        delay = timedelta(
            seconds=_maybe_edge_case(
                rng, default_delay, [-20, 40, 700, 4000, 8000, 16000]
            )
        )
        key = _maybe_edge_case(rng, row[0], [None, "gateway"])
        produced.append(
            (
                ts + delay,
                None if key is None else key.encode(),
                _generate_payload(rng, row),
            )
        )
    produced += [
        (ts + timedelta(hours=1), key, value) for ts, key, value in produced[::40]
    ]
    offsets = {0: 0, 1: 2**32 - 500, 2: 2**16 - 200, 7: 10}
    messages = []
    produced.sort(key=lambda message: message[0] + timedelta(seconds=rng.randrange(99)))
    for ts, key, value in produced:
        partition = rng.choice(
            [0, 1, 1, 2] + [7] * (ts > midnight + timedelta(minutes=9))
        )
        offsets[partition] += _maybe_edge_case(rng, 1, [1, 1, 2, 9, 200_000])
        messages.append((key, value, partition, offsets[partition], ts))
    rng.shuffle(messages)
    return messages


def _commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    commits = [("dq", 99, 1, 5), ("curated", 99, 2, 2**40), ("gone", 0, 99, 1)]
    for consumer in ("alerts", "Alerts", "curated", "dq"):
        for batch_id, message in enumerate(rng.sample(messages, 12)):
            if message[2] != 7:
                commits.append(
                    (consumer, batch_id, message[2], message[3] + rng.randrange(2))
                )
    return commits


def _generate_kpis(rng: Random) -> list[tuple]:
    rows = []
    for device in DEVICES:
        for day_offset, baseline_c in ((-2, 70), (0, 78)):
            seconds = -1800.0
            while seconds < 1500:
                start = HISTORY_MIDNIGHT + timedelta(days=day_offset, seconds=seconds)
                mean = _maybe_edge_case(
                    rng, rng.gauss(baseline_c, 1), [None, NAN, INF, 2.675, 90.125]
                )
                rows.append(
                    (
                        device,
                        rng.choice([0, 1, 3, 3]),
                        77.7 if device == "stuck" else mean,
                    )
                    + (
                        _maybe_edge_case(
                            rng, rng.choice([0.2, 0.3, 0.52]), EDGE_CASE_VIBRATIONS
                        ),
                        start,
                    )
                    + (
                        start + timedelta(seconds=30),
                        f"{start:%Y-%m-%d}",
                        f"{start:%H}",
                    )
                )
                seconds += rng.choice([0, 30, 30, 30, 30, 30, 30, 60, 90, 300, 330])
                seconds += 7.5 if device == "A" and rng.random() < 0.1 else 0
    return rows + rng.choices(rows, k=80)
