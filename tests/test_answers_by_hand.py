"""Test jobs on small boundary-case inputs against hand-computed expected results."""

import math
from datetime import date

import pytest

from fabpulse.plans.catalog import discover_jobs
from tests.builders import INF, NAN, at, make_event, make_kpi, make_payload
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables

TODAY = date(2025, 8, 17)
TOMORROW = date(2025, 8, 18)
HOUR, DAY, MIDNIGHT = 3600, 86_400, 43_200
HOT = 90.0


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a job on the given tables. Omitted tables are empty."""

    def run_job(name, **tables):
        write_tables(tmp_path, **tables)
        return discover_jobs()[name].run(spark, str(tmp_path))

    return run_job


def topic(*messages):
    """Build single-partition topic rows from payloads or (payload, arrival second) tuples."""
    timestamped = (
        message if isinstance(message, tuple) else (message, 0) for message in messages
    )
    return [
        (b"k", value.encode(), 0, offset, at(second))
        for offset, (value, second) in enumerate(timestamped)
    ]


def test_alert_episodes(job):
    rows = [
        make_event("a", 0, HOT),
        make_event("a", 0, HOT),
        make_event("a", 30),
        make_event("a", 60, None, NAN),
    ]
    rows += [
        make_event("a", 120.001, 86.0, None),
        make_event("b", 0, 85.0, 0.5),
        make_event(None, 0, HOT),
    ]
    assert_rows_equal(
        job("alert_episodes", sensor_readings=rows),
        [
            ("a", at(0), at(60), 3, HOT, NAN),
            ("a", at(120.001), at(120.001), 1, 86.0, None),
        ],
    )


def test_line_incidents(job):
    rows = [
        make_event("b", 0, HOT),
        make_event("a", 0, HOT),
        make_event("c", 60, HOT),
        make_event("d", 120.001, HOT),
    ]
    rows += [make_event(device, 0, HOT, line="L02") for device in "xxy"]
    rows += [make_event(device, 0, HOT, line=None) for device in "xyz"]
    result_df = job("line_incidents", sensor_readings=rows)
    assert_rows_equal(result_df, [("fab1", "L01", at(0), at(60), 3, "a")])


def test_device_reliability(job):
    rows = [
        make_event("a", 0),
        make_event("a", 60, HOT),
        make_event("a", 70, HOT),
        make_event("a", 130.5, HOT),
    ]
    rows += [make_event("a", 140.5), make_event("calm", 0), make_event("calm", 5)]
    assert_rows_equal(
        job("device_reliability", sensor_readings=rows),
        [("a", 80.0, 2, 10.0, 2, 35.0, 5.0), ("calm", 5.0, 1, 0.0, 0, None, None)],
    )


def test_top_alerting_devices(job):
    rows = [make_event(device, 0, HOT) for device in "abcdefghijkk"] + [
        make_event("k"),
        make_event("calm"),
    ]
    rows += [make_event("a", MIDNIGHT, HOT, site=None)]
    assert_rows_equal(
        job("top_alerting_devices", sensor_readings=rows),
        [(TODAY, "fab1", 1, "k", 3, 2, 2 / 3), (TOMORROW, None, 1, "a", 1, 1, 1.0)]
        + [
            (TODAY, "fab1", rank, device, 1, 1, 1.0)
            for rank, device in enumerate("abcdefghi", 2)
        ],
    )


def test_alert_threshold_sweep(job):
    rows = [
        make_event("a", 0, 90.0, None),
        make_event("b", 0, None, 0.5),
        make_event(None, 0, 70.0, NAN),
        make_event(),
    ]
    expected = []
    for threshold_c, temperature_alerts in {80: 1, 85: 1, 90: 0, 95: 0}.items():
        for threshold_mg, vibration_alerts in {300: 1, 500: 0, 700: 0, 1000: 0}.items():
            n_devices = temperature_alerts + vibration_alerts
            expected.append(
                (
                    threshold_c,
                    threshold_mg,
                    n_devices + 1,
                    n_devices,
                    (n_devices + 1) / 4,
                )
            )
    assert_rows_equal(job("alert_threshold_sweep", sensor_readings=rows), expected)


def test_alert_debounce_sweep(job):
    rows = [
        make_event("a", 298 + n, HOT if flag == "!" else 70.0)
        for n, flag in enumerate("!!!.!")
    ]
    rows += [make_event("b", 0, HOT), make_event("b", 0), make_event("b", 9000, HOT)]
    assert_rows_equal(
        job("alert_debounce_sweep", sensor_readings=rows),
        [
            (1, 3, 2, 1.0),
            (2, 2, 2, 5 / 6),
            (3, 1, 1, 0.5),
            (5, 0, 0, 0.0),
            (10, 0, 0, 0.0),
        ],
    )


def test_alert_debounce_sweep_without_alerts(job):
    result_df = job("alert_debounce_sweep", sensor_readings=[make_event()])
    assert_rows_equal(result_df, [(streak, 0, 0, None) for streak in (1, 2, 3, 5, 10)])


def test_alert_kpi_context(job):
    alerts = topic(
        *(make_payload("a", seconds) for seconds in (29.999, 30, 630, 630.001)),
        make_payload(None, 30),
    )
    kpis = [
        make_kpi("a", 0, 99.0),
        make_kpi("a", 0, None, n_events=2),
        make_kpi("a", 0, NAN, n_events=2),
    ]
    result_df = job(
        "alert_kpi_context",
        sensor_alerts=alerts,
        curated_kpis=[*kpis, make_kpi(None, 0)],
    )
    matched = (at(30), 2, NAN)
    unmatched = (None, None, None)
    assert_rows_equal(
        result_df.select("msg_offset", "window_end", "n_events", "avg_temperature_c"),
        [
            (0, *unmatched),
            (1, *matched),
            (2, *matched),
            (3, *unmatched),
            (4, *unmatched),
        ],
    )


def test_alert_kpi_reconciliation(job):
    alert_peaks = [
        ("same", 29.999, 0.7),
        (None, 0, NAN),
        ("low", 0, 0.6),
        ("next", 30, 0.8),
    ]
    alerts = topic(
        *(
            make_payload(device, seconds, vibration=g)
            for device, seconds, g in alert_peaks
        )
    )
    kpi_peaks = {"same": 0.7, None: NAN, "low": 0.9, "calm": 0.5}
    rows = [make_kpi(device, 0, vibration=g) for device, g in kpi_peaks.items()]
    assert_rows_equal(
        job("alert_kpi_reconciliation", sensor_alerts=alerts, curated_kpis=rows),
        [
            ("low", at(0), 0.6, 0.9, "alert_missing"),
            ("next", at(30), 0.8, None, "kpi_missing"),
        ],
    )


def test_alert_punctuality(job):
    alerts = topic(
        (make_payload("a"), 10),
        (make_payload("a"), 500),
        (make_payload("b"), 10.001),
        (make_payload("c", 5), 0),
    )
    result_df = job("alert_punctuality", sensor_alerts=alerts)
    assert_rows_equal(result_df, [(TODAY, None, 3, 2, 2 / 3, 10_001)])


def test_sliding_line_kpi_stream(job):
    events = topic(
        make_payload("a", 0, HOT, NAN),
        make_payload("b", 60, 70.0),
        make_payload("z", 390, site="later"),
    )
    shared_windows = [
        (at(start), 2, 80.0, NAN, 1, 0.5) for start in (-180, -120, -60, 0)
    ]
    assert_rows_equal(
        job("sliding_line_kpi_stream", sensor_events=events).drop(
            "site", "line", "window_end"
        ),
        [
            (at(-240), 1, HOT, NAN, 1, 1.0),
            *shared_windows,
            (at(60), 1, 70.0, 0.1, 0, 0.0),
        ],
    )


def test_site_line_rollup(job):
    rows = [make_event("a", 0, HOT), make_event("a", 0, 70.0, line=None)]
    rows += [make_event(None, 0, None, NAN, site=None)]
    assert_rows_equal(
        job("site_line_rollup", sensor_readings=rows).drop("day"),
        [
            ("line", "fab1", "L01", 1, 1, 1, HOT, 0.1),
            ("line", "fab1", None, 1, 0, 1, 70.0, 0.1),
            ("line", None, "L01", 1, 1, 0, None, NAN),
            ("site", "fab1", None, 2, 1, 1, 80.0, 0.1),
            ("site", None, None, 1, 1, 0, None, NAN),
            ("all", None, None, 3, 2, 1, 80.0, NAN),
        ],
    )


def test_reading_profile(job):
    rows = [
        make_event("", 0, value) for value in (0.0, -0.0, NAN, NAN, INF, None, -7.0)
    ]
    result_df = job(
        "reading_profile", sensor_readings=[*rows, make_event(None, None, NAN)]
    )
    assert result_df.count() == 14
    assert_rows_equal(
        result_df.filter(result_df.column_name.isin("device_id", "temperature_c")),
        [
            (TODAY, "device_id", 7, 0, 1, None, None),
            (TODAY, "temperature_c", 7, 1, 4, -7.0, 0.0),
            (None, "device_id", 1, 1, 0, None, None),
            (None, "temperature_c", 1, 0, 1, None, None),
        ],
    )


def test_conflicting_readings(job):
    rows = [make_event("a", 0, value) for value in (NAN, NAN, None, 1.0, 999.0)]
    rows += [make_event("copy", 0, NAN)] * 2 + [
        make_event(None, 0, 1.0),
        make_event(None, 0, 2.0),
    ]
    assert_rows_equal(
        job("conflicting_readings", sensor_readings=rows),
        [("a", at(0), 5, 4, 1.0, 999.0)],
    )


def test_curated_table_audit(job):
    rows = [make_kpi("a", 0, NAN)] * 3 + [
        make_kpi(None, HOUR, 1.0),
        make_kpi(None, HOUR, 2.0),
    ]
    rows += [
        make_kpi("a", 2 * HOUR + 1),
        (*make_kpi("b", 0)[:-1], "14"),
        make_kpi("a", 3 * HOUR),
    ]
    assert_rows_equal(
        job("curated_table_audit", curated_kpis=rows).drop("kpi_date"),
        [
            ("12", 3, 2, 0, 0, "compact"),
            ("13", 2, 0, 1, 0, "backfill"),
            ("14", 2, 0, 0, 2, "backfill"),
        ],
    )


def test_quarantine_triage(job):
    duplicate_event = make_event(None, 0, NAN)
    unique_event = make_event(None, None)
    rows = [
        (*duplicate_event, "invalid_temp", at(1)),
        (*duplicate_event, "invalid_temp", at(9)),
    ]
    rows += [
        (*duplicate_event, "missing_key", at(2)),
        (*unique_event, "missing_key", at(3)),
    ]
    result_df = job("quarantine_triage", quarantined_events=rows)
    assert_rows_equal(result_df, [("fab1", None, 4, 2, 1, 2, 1, at(9))])


def test_dq_rate_trend(job):
    attempts = [
        (1, 0, 99, 9, 9, at(0)),
        (1, 0, 8, 2, None, at(HOUR)),
        (1, 0, 7, 5, 5, at(HOUR)),
    ]
    other_batches = [
        (2, 0, 2, 0, 1, at(HOUR + 5)),
        (2, 1, 0, None, None, at(HOUR - 0.001)),
    ]
    assert_rows_equal(
        job("dq_rate_trend", dq_summaries=attempts + other_batches),
        [(at(0), 1, 0, 0, 0, None, None), (at(HOUR), 2, 10, 2, 1, 0.2, 0.1)],
    )


def test_quarantine_reconciliation(job):
    summaries = [(1, 0, 9, 5, 5, at(0)), (1, 0, 9, 2, None, at(1))]
    quarantined = [
        (*make_event(), "invalid_temp", at(seconds))
        for seconds in (MIDNIGHT - 1, MIDNIGHT)
    ]
    assert_rows_equal(
        job(
            "quarantine_reconciliation",
            dq_summaries=summaries,
            quarantined_events=quarantined,
        ),
        [
            (TODAY, "invalid_temp", 2, 1, -1),
            (TODAY, "missing_key", 0, 0, 0),
            (TOMORROW, "invalid_temp", 0, 1, 1),
        ],
    )


def test_time_format_usage(job):
    timestamps = [
        "2025-08-17T12:00:00Z",
        "2025-02-30T12:00:00Z",
        "2025-08-17T12:00:00+05:45",
        "soon",
    ]
    events = topic(
        *(make_payload(f"d{n}", None, ts=text) for n, text in enumerate(timestamps)),
        make_payload("x", None),
    )
    assert_rows_equal(
        job("time_format_usage", sensor_events=events),
        [
            ("ts", "9999-99-99T99:99:99Z", 2, 1, 0, 2),
            ("ts", "9999-99-99T99:99:99+99:99", 1, 0, 1, 1),
            ("ts", "*", 1, 0, 0, 1),
        ],
    )


def test_consumer_lag(job):
    events = [(None, None, 0, offset, at(-offset)) for offset in (10, 11, 15)]
    commits = [
        ("mid", 1, 0, 16),
        ("mid", 2, 0, 11),
        ("old", 1, 0, 7),
        ("done", 1, 0, 16),
    ]
    assert_rows_equal(
        job(
            "consumer_lag",
            sensor_events=events,
            consumer_offsets=[*commits, ("new", 1, 9, 3)],
        ),
        [
            ("mid", 0, 11, 16, 2, at(-15), 0),
            ("old", 0, 7, 16, 3, at(-15), 3),
            ("done", 0, 16, 16, 0, None, 0),
            ("new", 0, None, 16, 3, at(-15), 0),
        ],
    )


def test_topic_throughput(job):
    events = [(b"", "ü".encode(), 0, 0, at(0)), (None, None, 0, 1, at(59.999))]
    events += [(b"key", b"x", 1, 0, at(30)), (b"k", None, 0, 2, at(60))]
    assert_rows_equal(
        job("topic_throughput", sensor_events=events),
        [
            (0, at(0), 2, 2, 1, 2 / 3),
            (1, at(0), 1, 4, 0, 1 / 3),
            (0, at(60), 1, 1, 0, 1.0),
        ],
    )


def test_heavy_message_keys(job):
    keys = [b"flood"] * 197 + [b"just"] * 2 + [b"rare"] + [None] * 50
    events = [(key, None, 0, n, at(0)) for n, key in enumerate(keys)]
    assert_rows_equal(
        job(
            "heavy_message_keys",
            sensor_events=[*events, (b"rare", None, 1, 0, at(HOUR))],
        ),
        [(at(0), "flood", 197), (at(0), "just", 2), (at(HOUR), "rare", 1)],
    )


def test_device_key_audit(job):
    key_partitions = [(b"a", 0), (b"a", 0), (b"A", 1), (None, 2)]
    events = [
        (key, make_payload("a").encode(), partition, n, at(0))
        for n, (key, partition) in enumerate(key_partitions)
    ]
    assert_rows_equal(
        job("device_key_audit", sensor_events=events), [("a", 4, 1, 1, 3, 0.5)]
    )


def test_device_clock_skew(job):
    lower_medians = {"a": 5, "b": 5.001, "c": -5, "d": -5.0001}
    delays = {device: [delay] * 5 + [99] * 5 for device, delay in lower_medians.items()}
    delays["few"] = [0] * 9
    events = topic(
        *(
            (make_payload(device), delay)
            for device in delays
            for delay in delays[device]
        )
    )
    assert_rows_equal(
        job("device_clock_skew", sensor_events=events).drop("n_messages"),
        [
            ("a", 5000, "ok"),
            ("b", 5001, "behind"),
            ("c", -5000, "ok"),
            ("d", -5001, "ahead"),
        ],
    )


def test_watermark_sizing(job):
    events = topic(
        (make_payload("a", 90), 0),
        (make_payload("b", -900), 9.999),
        (make_payload("c", 29), 10),
        (make_payload(None, 30), 10),
    )
    late_counts = {0: 2, 30: 2, 60: 1, 120: 0, 600: 0, 3600: 0}
    result_df = job("watermark_sizing", sensor_events=events)
    assert_rows_equal(
        result_df,
        [(delay, 4, n_late, n_late / 4) for delay, n_late in late_counts.items()],
    )


def test_fast_clock_losses(job):
    initial_messages = [(make_payload("fast", 120), 0), (make_payload("right", 0), 0)]
    later_messages = [
        (make_payload("lost", 60), 60),
        (make_payload("just in", 90), 90),
        (make_payload("late anyway", -31), 20),
    ]
    result_df = job(
        "fast_clock_losses", sensor_events=topic(*initial_messages, *later_messages)
    )
    assert_rows_equal(result_df, [("fast", 1, at(60), at(60))])


def test_dedup_horizon_sizing(job):
    duplicates = [(make_payload("a", vibration=NAN), second) for second in (0, 3, 10)]
    events = topic(
        *duplicates,
        (make_payload("b"), 0),
        (make_payload("b"), 60.001),
        make_payload("single"),
    )
    missed_counts = {1: 2, 10: 1, 60: 1, 600: 0, 3600: 0, 21600: 0}
    result_df = job("dedup_horizon_sizing", sensor_events=events)
    assert_rows_equal(
        result_df, [(horizon, 2, n, n / 2) for horizon, n in missed_counts.items()]
    )


def test_time_in_status(job):
    rows = [
        make_event("a", 0),
        make_event("a", 10),
        make_event("a", 100, HOT),
        make_event("a", 100, 70.0, NAN),
    ]
    rows += [make_event("a", MIDNIGHT - 5), make_event("a", MIDNIGHT + 15)]
    assert_rows_equal(
        job("time_in_status", sensor_readings=rows).drop("device_id"),
        [(TODAY, "OK", 90.0, 2), (TODAY, "HOT_VIB", 60.0, 1), (TOMORROW, "OK", 0.0, 0)],
    )


def test_reporting_completeness(job):
    rows = [make_event("a", seconds) for seconds in (0, 0, 10, 20, 50, 80, 140, 201)]
    assert_rows_equal(
        job("reporting_completeness", sensor_readings=rows), [("a", 10, 5, 9, 5 / 14)]
    )


def test_line_mean_correlation(job):
    series = {
        "up": lambda n: 70.0 + n,
        "down": lambda n: 70.0 - 3 * n,
        "flat": lambda n: 70.0,
    }
    rows = [
        make_event(device, 30 * n, temperature_fn(n))
        for device, temperature_fn in series.items()
        for n in range(10)
    ]
    rows += [
        make_event(device, 30 * n, line="L02") for device in "xy" for n in range(9)
    ]
    rows += [make_event("up", 900)]
    assert_rows_equal(
        job("line_mean_correlation", sensor_readings=rows).drop("site", "line"),
        [("up", 10, 11.25, -1.0), ("down", 10, -15.75, -1.0), ("flat", 10, 4.5, None)],
    )


def test_kpi_gap_fill(job):
    rows = [
        make_kpi("a", 0, 59.0),
        make_kpi("a", 0, 61.0),
        make_kpi("a", 30, NAN),
        make_kpi("a", 300),
        make_kpi("a", 630),
    ]
    interpolated = [("a", at(30 * n), 60.0 + n, 0 < n < 10) for n in range(11)]
    assert_rows_equal(
        job("kpi_gap_fill", curated_kpis=rows),
        [*interpolated, ("a", at(630), 70.0, False)],
    )


def test_temperature_trend(job):
    rows = [make_kpi("a", n * DAY / 9, 70.0 + n) for n in range(10)] + [
        make_kpi("a", 0, INF)
    ]
    rows += [make_kpi("short", n * (DAY - 9) / 9) for n in range(10)]
    rows += [make_kpi("few", n * DAY) for n in range(9)]
    assert_rows_equal(
        job("temperature_trend", curated_kpis=rows), [("a", 10, 9.0, 79.0, 142.0)]
    )


def test_rolling_temperature_outliers(job):
    baseline = [67.0, 67.0, 73.0, 73.0] + [70.0] * 6
    candidates = {
        "in": (300, 62.0),
        "out": (300.001, 62.0),
        "three": (1, 76.0),
        "same": (0, 62.0),
    }
    rows = [make_event(device, 0, value) for device in candidates for value in baseline]
    rows += [make_event(device, *reading) for device, reading in candidates.items()]
    result_df = job("rolling_temperature_outliers", sensor_readings=rows)
    assert_rows_equal(result_df, [("in", at(300), 62.0, 10, 70.0, -4.0)])


def test_temperature_distribution_drift(job):
    history = [
        make_event(device, 0, value) for device in "ab" for value in [70.0, 71.0] * 10
    ]
    current = [
        make_payload("a", 0, value) for value in [70.0] * 5 + [71.0] * 13 + [72.0] * 2
    ]
    events = topic(*current, *[make_payload("b")] * 19)
    result_df = job(
        "temperature_distribution_drift", sensor_readings=history, sensor_events=events
    )
    assert_rows_equal(result_df, [("a", 20, 20, 0.25)])


def test_joint_anomaly_scores(job):
    corners = [(70.0 + c, 1.0 + g) for c in (-1, 1) for g in (-0.25, 0.25)]
    history = [make_event("a", 0, *point) for point in [*corners * 8, (70.0, 1.0)]]
    history += [make_event("few", 0, *point) for point in [*corners * 7, (70.0, 1.0)]]
    points = [(73.0, 1.75), (73.0, 1.5), (70.0 + math.sqrt(13.83), 1.0), (70.0, NAN)]
    events = topic(
        *(
            make_payload(device, 0, *point)
            for device in ("a", "few")
            for point in points
        )
    )
    result_df = job(
        "joint_anomaly_scores", sensor_readings=history, sensor_events=events
    )
    assert_rows_equal(result_df.select("msg_offset", "score"), [(0, 18.0), (2, 13.83)])
