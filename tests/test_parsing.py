"""Tests for message parsing. All malformed payloads are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from fabpulse.config import Limits
from fabpulse.functions import payload
from fabpulse.operators.events import (
    filter_alerts,
    message_lines,
    message_text,
    parse_messages,
    prefilter_alert_messages,
)
from fabpulse.operators.payload_checks import (
    field_usage,
    recover_measures,
    find_schema_violations,
)
from fabpulse.operators.quality import recover_missing_keys
from tests.builders import INF, NAN, NOON, make_messages_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

CANONICAL_PAYLOAD = (
    '{"device_id":"MTR-00123","ts":"2025-08-17T12:34:56.789Z","temperature_c":78.6,'
    '"vibration_g":0.12,"status":"OK","site":"fab1","line":"L01"}'
)
NULL_EVENT = (None,) * 7


def assert_parsed(spark, cases, *columns):
    parsed = parse_messages(make_messages_df(spark, cases), "msg_offset")
    expected = [(offset, *values) for offset, values in enumerate(cases.values())]
    assert_rows_equal(
        parsed.select("msg_offset", *columns) if columns else parsed, expected
    )


def make_timestamp(*time_parts):
    return datetime(2025, 8, 17, *time_parts)


def test_parses_canonical_message(spark):
    event_ts = make_timestamp(12, 34, 56, 789000)
    assert_parsed(
        spark,
        {CANONICAL_PAYLOAD: ("MTR-00123", event_ts, 78.6, 0.12, "OK", "fab1", "L01")},
    )


def test_all_fields_are_null_unless_payload_is_a_single_json_object(spark):
    truncated = [CANONICAL_PAYLOAD[:length] for length in range(len(CANONICAL_PAYLOAD))]
    trailing_data = [
        CANONICAL_PAYLOAD + suffix
        for suffix in (" x", "}", "]", ",", CANONICAL_PAYLOAD, "," + CANONICAL_PAYLOAD)
    ]
    non_objects = ["17", "null", "[1,2]", f"[{CANONICAL_PAYLOAD}]"]
    invalid_json = [None, "not json", "{'site':'a'}", b"\xff\xfe"]
    assert_parsed(
        spark,
        dict.fromkeys(
            truncated + trailing_data + non_objects + invalid_json, NULL_EVENT
        ),
    )


def test_parses_top_level_fields_by_exact_name_and_keeps_last_duplicate(spark):
    cases = {
        ' \n{ "device_id" : "a",\n"temperature_c" : 1 }\n': ("a", 1.0),
        '{"Device_Id":"a","temp_c":1,"probe":{"device_id":"b","temperature_c":2}}': (
            None,
            None,
        ),
        '{"probe":{"x":1,"x":2},"device_id":"}","temperature_c":3}': ("}", 3.0),
        '{"device_id":"a","device_id":"b","temperature_c":"x","temperature_c":4}': (
            "b",
            4.0,
        ),
        '{"device_id":"a","device_id":null,"temperature_c":5,"temperature_c":"5"}': (
            None,
            None,
        ),
        '{"device\\u005fid":"\\"\\u00fc\\\\","faulty":"no","temperature_c":6} ': (
            '"ü\\',
            6.0,
        ),
        '{"device_id":5}': ("5", None),
        '{"device_id":true}': ("true", None),
        '{"device_id":{"a":[1,"b"]}}': ('{"a":[1,"b"]}', None),
        '{"device_id":""}': ("", None),
    }
    assert_parsed(spark, cases, "device_id", "temperature_c")


def test_measures_parse_to_number_or_null_without_affecting_other_fields(spark):
    numbers = {"85": 85.0, "-1.5e2": -150.0, "1e999": INF, "NaN": NAN, '"NaN"': NAN}
    infinities = {
        "Infinity": INF,
        '"Infinity"': INF,
        "-Infinity": -INF,
        '"-Infinity"': -INF,
    }
    invalid = [
        '"85"',
        '"hot"',
        '""',
        '"nan"',
        '"+INF"',
        '"+Infinity"',
        "true",
        "[85]",
        '{"a":1}',
    ]
    cases = {
        f'{{"temperature_c":{text},"vibration_g":{text},"site":"s"}}': (
            value,
            value,
            "s",
        )
        for text, value in (
            numbers | infinities | dict.fromkeys([*invalid, "null"])
        ).items()
    }
    assert_parsed(spark, cases, "temperature_c", "vibration_g", "site")


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    literals = [
        "1e3",
        "12345678901234567890.5",
        "1.50",
        "-0",
        "1e999",
        "NaN",
        "-Infinity",
    ]
    cases = {
        f'{{"device_id":{text},"line": {text} }}': (text, text) for text in literals
    }
    assert_parsed(
        spark, cases | {'{"device_id":"1.0"}': ("1.0", None)}, "device_id", "line"
    )


def test_unsupported_infinity_literals_are_malformed(spark):
    payloads = [
        CANONICAL_PAYLOAD.replace("0.12", token)
        for token in ("+INF", "+Infinity", "-INF")
    ]
    assert_parsed(spark, dict.fromkeys(payloads, NULL_EVENT))
    assert (
        collect_sorted_rows(
            find_schema_violations(make_messages_df(spark, payloads)), "problem"
        )
        == [("malformed",)] * 3
    )


def test_long_number_in_unknown_field_is_ignored(spark):
    value = f'{{"serial":{"7" * 1200},{CANONICAL_PAYLOAD[1:]}'
    assert_parsed(spark, {value: ("MTR-00123", 78.6)}, "device_id", "temperature_c")
    assert find_schema_violations(make_messages_df(spark, [value])).isEmpty()


def test_long_string_is_not_truncated(spark):
    status = 'say "hi" \\ ' * 20_000
    value = json.dumps({"status": status, "probe": {}, "temperature_c": 1})
    assert_parsed(spark, {value: (status, 1.0)}, "status", "temperature_c")


@pytest.mark.parametrize("field", ["ts", "event_ts"])
def test_timestamp_formats(spark, field):
    valid = {
        "2025-08-17T12:34:56.789Z": make_timestamp(12, 34, 56, 789000),
        "2025-08-17T12:34:56.78Z": make_timestamp(12, 34, 56, 780000),
        "2025-08-17T12:34:56.7Z": make_timestamp(12, 34, 56, 700000),
        "2025-08-17T12:34:56Z": make_timestamp(12, 34, 56),
        "2025-08-17T12:34:56.789+0530": make_timestamp(7, 4, 56, 789000),
        "2025-08-17T12:34:56-05": make_timestamp(17, 34, 56),
        "1970-01-01T00:00:00+09": datetime(1969, 12, 31, 15),
    }
    invalid_suffixes = ("+05:30", ".789123Z", ".Z", "", "z", "Z ", "+25")
    invalid = [
        *(f"2025-08-17T12:34:56{suffix}" for suffix in invalid_suffixes),
        *("2025-08-17 12:34:56Z", "2025-08-17t12:34:56Z", "+12025-08-17T12:34:56Z"),
        *("2025-02-30T12:34:56Z", "2025-08-17T24:00:00Z", "2025-8-17T12:34:56Z"),
        *("garbage", "", None, 1755434096789),
    ]
    timestamps = valid | dict.fromkeys(invalid)
    cases = {
        json.dumps({field: text}): (event_ts,) for text, event_ts in timestamps.items()
    }
    assert_parsed(spark, cases, "event_ts")


def test_ts_takes_precedence_over_event_ts_only_if_parseable(spark):
    cases = {
        '{"ts":"2025-08-17T01:00:00Z","event_ts":"2025-08-17T02:00:00Z"}': (
            make_timestamp(1),
        ),
        '{"ts":"unsynced","event_ts":"2025-08-17T02:00:00Z"}': (make_timestamp(2),),
    }
    assert_parsed(spark, cases, "event_ts")


def test_each_invalid_byte_becomes_one_replacement_character(spark):
    cases = {
        None: None,
        b"": "",
        "ü€🔧\n".encode(): "ü€🔧\n",
        b"a\xffb\xfe": "a\ufffdb\ufffd",
        b"\xe2\x82 \xe2\x82\xac": "\ufffd\ufffd €",
        b"\xf0\x9f\x94": "\ufffd" * 3,
        b"\xed\xa0\x80\xc0\xaf\x00": "\ufffd" * 5 + "\x00",
    }
    assert_rows_equal(
        message_text(make_messages_df(spark, cases)),
        [(None, text) for text in cases.values()],
    )


@pytest.mark.parametrize(
    ("key", "line"), [("a", "a | {}"), ("", " | {}"), (None, "null | {}")]
)
def test_message_lines_render_missing_key_as_null(spark, key, line):
    assert collect_sorted_rows(message_lines(make_messages_df(spark, ["{}"], key))) == [
        (0, 0, line)
    ]


def test_reports_schema_violations(spark):
    cases = {
        CANONICAL_PAYLOAD: [],
        None: [("*", "empty")],
        "": [("*", "empty")],
        " ": [("*", "malformed")],
        "{} {}": [("*", "malformed")],
        "{}]": [("*", "malformed")],
        "null": [("*", "malformed")],
        '{"ts":null,"other":1}': [("device_id", "missing"), ("ts", "missing")],
        '{"device_id":NaN,"event_ts":7}': [
            ("device_id", "wrong_type"),
            ("event_ts", "wrong_type"),
        ],
        '{"device_id":"7","ts":"","event_ts":"2025-08-17T02:00:00Z"}': [
            ("ts", "bad_time")
        ],
        CANONICAL_PAYLOAD[:-1]
        + ',"temperature_c":"7","vibration_g":"NaN"}': [
            ("temperature_c", "wrong_type")
        ],
    }
    violations = find_schema_violations(make_messages_df(spark, cases))
    expected = [
        (None if value is None else value.encode(), *problem)
        for value, problems in cases.items()
        for problem in problems
    ]
    assert_rows_equal(violations.select("msg_value", "field", "problem"), expected)


def test_field_usage_distinguishes_json_types(spark):
    payloads = [
        '{"site":"NaN","a":NaN,"b":"17","c":-17,"d":"true","e":true,"f":null,"":"{"}',
        '{"g":{"nested":1},"h":[],"site":1,"site":"x","Site":-Infinity}',
        '{"cut":1',
    ]
    expected = {
        "a": "number",
        "b": "string",
        "c": "number",
        "d": "string",
        "e": "boolean",
    }
    expected |= {
        "f": "null",
        "": "string",
        "g": "object",
        "h": "array",
        "Site": "number",
    }
    assert_rows_equal(
        field_usage(make_messages_df(spark, payloads)).drop("first_seen", "last_seen"),
        [(name, json_type, 1, False) for name, json_type in expected.items()]
        + [("site", "string", 2, True)],
    )


def make_fuzzed_payloads(count):
    """Yield copies of the canonical payload with random insertions, replacements or deletions."""
    rng = Random(0)
    fragments = [
        *'",:{}[]\\ \n-.0e',
        "",
        "",
        "NaN",
        "null",
        ',"ts":1',
        ',"x":-2.5',
        ',"a":"b,c:1}"',
    ]
    for _ in range(count):
        text = CANONICAL_PAYLOAD
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(fragments) + text[index + rng.randrange(2) :]
            )
        yield text


def test_payload_audit_fast_paths_do_not_change_results(spark, monkeypatch):
    messages = make_messages_df(spark, make_fuzzed_payloads(6000))

    def run_audits():
        return collect_sorted_rows(
            find_schema_violations(messages)
        ), collect_sorted_rows(field_usage(messages))

    assert (
        0
        < messages.filter(
            payload.is_plainly_valid(messages.msg_value.cast("string"))
        ).count()
    )
    fast_path_results = run_audits()
    monkeypatch.setattr(payload, "is_plainly_valid", lambda text: F.lit(False))
    monkeypatch.setattr(payload, "outline", lambda text: text)
    assert run_audits() == fast_path_results


@pytest.mark.parametrize("limits", [Limits(), Limits(hot_c=78.6, vibration_g=0.12)])
def test_alert_prefilter_has_no_false_negatives(spark, limits):
    edge_cases = [
        '"temperature_c":99',
        '"temperature_c" : 99,"x":1',
        '"temperature\\u005fc":99,"x":1',
        '"temperature_c":9.9e1,"status":"temperature_c"',
        '"temperature_c":99,"probe":{"temperature_c":1,"x":1}',
        '"temperature_c":99,"\\"temperature_c":1,"old_temperature_c":1,"x":1',
        '"vibration_g":NaN,"x":1',
        '"vibration_g":"Infinity","x":1',
    ]
    alert_payloads = [f"{CANONICAL_PAYLOAD[:-1]},{fields}}}" for fields in edge_cases]
    messages = make_messages_df(
        spark, [*alert_payloads, None, *make_fuzzed_payloads(6000)]
    )
    candidates = prefilter_alert_messages(messages, limits)
    expected = collect_sorted_rows(
        filter_alerts(parse_messages(messages, "msg_offset"), limits=limits)
    )
    assert [row[0] for row in expected[: len(edge_cases)]] == list(
        range(len(edge_cases))
    )
    assert_rows_equal(
        filter_alerts(parse_messages(candidates, "msg_offset"), limits=limits), expected
    )
    assert prefilter_alert_messages(
        make_messages_df(spark, [CANONICAL_PAYLOAD]), limits
    ).isEmpty()


def test_parser_matches_python_json_on_fuzzed_payloads(spark):
    def parse_temperature(text):
        try:
            value = json.loads(text).get("temperature_c")
        except (ValueError, AttributeError):
            return None
        return float(value) if type(value) in (int, float) else None

    assert_parsed(
        spark,
        {text: (parse_temperature(text),) for text in make_fuzzed_payloads(6000)},
        "temperature_c",
    )


def test_recovers_measures_from_quoted_numbers_and_field_aliases(spark):
    records = [
        {"temperature_c": 70, "temp_c": 99},
        {"temperature_c": "hot", "probe": {"temp_c": 99}},
        {"temperature_c": "90.5", "temp_c": 70},
        {"temperature_c": None, "temp_c": "99", "vibration_g": 0.9},
        {"Temperature_C": 999, "vibration_g": "6e-1"},
    ]
    payloads = [
        json.dumps({"ts": "2025-08-17T01:00:00Z", **record}) for record in records
    ]
    recovered = recover_measures(make_messages_df(spark, payloads))
    assert_rows_equal(
        recovered.select("msg_offset", "temperature_c", "vibration_g", "missed_alert"),
        [(2, 90.5, None, True), (3, 99.0, 0.9, False), (4, 999.0, 0.6, False)],
    )


def test_key_recovery_prefers_payload_then_lenient_parsing_then_broker_time(spark):
    payloads = [
        CANONICAL_PAYLOAD,
        '{"ts":"2025-08-17T01:00:00Z","vibration_g":NaN}',
        '{"device_id":"a","ts":"2025-08-17T06:45:00.000001+05:45","temperature_c":1}',
        '{"device_id":"a","ts":"never","event_ts":"2025-08-17T01:00:00.1234Z"}',
        '{"device_id":"a","ts":"2025-08-17T01:00:00.1234567Z","temperature_c":1}',
    ]
    recovered = recover_missing_keys(make_messages_df(spark, payloads, key="k"))
    assert_rows_equal(
        recovered.select(
            "msg_offset", "device_id", "event_ts", "time_source", "recovered"
        ),
        [
            (1, "k", make_timestamp(1), "payload", True),
            (2, "a", make_timestamp(1, 0, 0, 1), "reparsed", True),
            (3, "a", make_timestamp(1, 0, 0, 123400), "reparsed", False),
            (4, "a", NOON, "broker", True),
        ],
    )
