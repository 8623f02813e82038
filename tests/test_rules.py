"""Tests for validation, alert and quarantine rules, and for the published JSON payloads."""

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from fabpulse.config import Limits
from fabpulse.functions import rules
from fabpulse.functions.numbers import round_half_even
from fabpulse.operators.events import alert_records, parse_messages, reading_records
from fabpulse.schemas import DOUBLE, schema
from tests.builders import INF, NAN, NOON, make_event, make_events_df, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_rules_at_boundary_values(spark):
    # Inputs: temperature, vibration. Expected: clean, alert, invalid temperature, status, category.
    cases = [
        (-50.0, 0.1, False, False, False, "OK", "boundary_temp"),
        (150.0, 0.1, False, True, False, "HOT", "boundary_temp"),
        (-50.01, 0.1, False, False, True, "OK", "invalid_temp"),
        (150.01, 0.6, False, True, True, "HOT_VIB", "invalid_temp"),
        (149.99, 0.1, True, True, False, "HOT", "clean"),
        (85.0, 0.5, True, False, False, "OK", "clean"),
        (85.01, None, True, True, False, "HOT", "clean"),
        (None, 0.6, True, True, False, "VIB", "clean"),
        (None, None, True, False, False, "OK", "clean"),
        (NAN, 0.1, False, True, True, "HOT", "invalid_temp"),
        (70.0, NAN, True, True, False, "VIB", "clean"),
        (70.0, -0.1, False, False, False, "OK", "negative_vibration"),
        (70.0, 0.0, True, False, False, "OK", "clean"),
    ]
    result_df = make_events_df(
        spark, [make_event("a", 0, *row[:2]) for row in cases]
    ).select(
        "temperature_c",
        "vibration_g",
        rules.is_clean(),
        rules.is_alert(),
        rules.has_invalid_temperature(),
        rules.derived_status(),
        rules.classify_event(),
    )
    assert_rows_equal(result_df, cases)


def test_event_with_null_device_id_is_both_clean_and_quarantined(spark):
    events_df = make_events_df(
        spark, [make_event(None), make_event(""), make_event("a", seconds=None)]
    )
    assert_rows_equal(
        events_df.select("device_id", rules.is_clean(), rules.has_missing_key()),
        [(None, True, True), ("", True, False), ("a", False, True)],
    )


def test_limits_are_configurable(spark):
    events_df = make_events_df(
        spark,
        [make_event("warm", temperature=61.0), make_event("wild", temperature=101.0)],
    )
    limits = Limits(hot_c=60, max_temperature_c=100)
    assert collect_sorted_rows(alert_records(events_df, limits=limits), "key") == [
        ("warm",)
    ]


def test_alert_json_omits_nulls_and_truncates_to_milliseconds(spark):
    event_ts = NOON + timedelta(microseconds=120_999)
    rows = [
        ("a", event_ts, 90.0, 0.0001, "OK", 'süd "2"\n', "L1"),
        (None, event_ts, None, NAN, None, None, None),
        make_event("too hot to be true", temperature=200.0),
    ]
    assert collect_sorted_rows(alert_records(make_events_df(spark, rows))) == [
        (None, '{"event_ts":"2025-08-17T12:00:00.120Z","vibration_g":"NaN"}'),
        (
            "a",
            '{"device_id":"a","event_ts":"2025-08-17T12:00:00.120Z","temperature_c":90.0,'
            '"vibration_g":1.0E-4,"status":"OK","site":"süd \\"2\\"\\n","line":"L1"}',
        ),
    ]


@pytest.mark.parametrize("digits", [2, 3])
def test_rounding_matches_python(spark, digits):
    rng = Random(digits)
    near_ties = [n / 10 ** (digits + 1) for n in range(-2005, 90_000, 10)]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 20) for _ in range(2000)
    ]
    values = [*near_ties, *mixed_magnitudes, 1e308, 5e-324, -0.0, NAN, INF, -INF]
    df = make_df(spark, [(value,) for value in values], schema(x=DOUBLE))
    rounded = df.select("x", round_half_even(F.col("x"), digits)).collect()
    assert [repr(actual) for _, actual in rounded] == [
        repr(round(x, digits)) for x, _ in rounded
    ]


def test_published_status_is_derived_from_unrounded_measurements(spark):
    [(key, value)] = collect_sorted_rows(
        reading_records(make_events_df(spark, [make_event("a", 0, 85.004, 0.5004)]))
    )
    fields = json.loads(value)
    assert (key, fields["temperature_c"], fields["vibration_g"]) == ("a", 85.0, 0.5)
    assert fields["status"] == "HOT_VIB"


def test_published_readings_round_trip(spark):
    rows = [
        make_event("a", 0.001, 70.25, 0.125, site='"\\\t\x01🔧'),
        make_event("", -1.8e9, -INF, None),
        make_event(None, None, None, None, None, None),
    ]
    records_df = reading_records(make_events_df(spark, rows))
    messages_df = records_df.select(records_df.value.cast("binary").alias("msg_value"))
    assert_rows_equal(parse_messages(messages_df), rows)


def test_publishing_without_keys(spark):
    readings_df = make_events_df(spark, [make_event()])
    assert collect_sorted_rows(reading_records(readings_df, key_by="none"), "key") == [
        (None,)
    ]
    with pytest.raises(ValueError, match="key_by"):
        reading_records(readings_df, key_by="site")
