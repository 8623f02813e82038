"""Parsing and serialization of JSON message payloads.

There are two parsers. ``parse_payload`` applies the fixed schema and is fast, but lenient in a few
edge cases. ``parse_json_tokens`` is strict and keeps every top-level field with its JSON type. It
is used for validation and schema drift reports, and to reparse the messages flagged by
``needs_strict_parsing``.

Parsing dominates the cost of most jobs. ``may_exceed_limits``, ``is_plainly_valid`` and ``outline``
work on the raw text, so a job can skip messages that cannot affect its result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from fabpulse.functions.times import (
    DEVICE_TIME_PATTERN,
    PUBLISHED_TIME_FORMAT,
    parse_time,
)
from fabpulse.schemas import (
    MEASURE_COLUMNS,
    PAYLOAD_SCHEMA,
    STRING,
    TIME_FIELDS,
    schema,
)

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "faulty"}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": PUBLISHED_TIME_FORMAT,
    "ignoreNullFields": "true",
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK, _NUMBER_MARK = "s", "n"
# Matches through the next unquoted number. Anchored to the end of the previous match, so it never
# starts inside a string. Matching stops at an invalid JSON literal such as +INF.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"+\-\dNI]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity)(?=\s*+[,}\]])"
)

# A valid measure token: a number, or the string "NaN", "Infinity" or "-Infinity".
_MEASURE_TOKEN = rf"^(?:{_NUMBER_MARK}|{_STRING_MARK}(?:NaN|Infinity|-Infinity)\z)"
# Spark may reformat a number that it reads as a string: 1e3 as 1000.0, -0 as 0, and NaN in quotes.
_RESPELLED_NUMBER = r'^(?:"|0\z|-?\d++\.)'

# Trivially valid JSON values: string contents without escapes, and short decimals.
_TEXT = r'[^"\\\x00-\x1f]*+'
_NUMBER = r"(?:0|[1-9]\d{0,15}+)(?:\.\d{1,20}+)?+"
_TEXT_FIELDS = "|".join(
    name for name in PAYLOAD_SCHEMA.names if name not in MEASURE_COLUMNS
)
_LABEL = rf'"(?:status|site|line)": ?"{_TEXT}"'
_NUMERIC_FIELD = rf'"(?!(?:{_TEXT_FIELDS})")\w++": ?-?{_NUMBER}'
# A device id and a timestamp (captured), followed only by labels and fields allowed to be numeric.
_USUAL_LAYOUT = (
    rf'^\{{"device_id": ?"{_TEXT}", ?"ts": ?"({DEVICE_TIME_PATTERN})"'
    rf"(?:, ?(?:{_LABEL}|{_NUMERIC_FIELD}))*+\}}\z"
)
# Matches a field at the end of the previous match, so it never starts inside a string. Captures
# everything before the value, then either a string's opening quote or a number's first digit.
_NEXT_PLAIN_FIELD = rf'\G([{{,] ?"\w++": ?)(?:("){_TEXT}"|-?(?=(\d)){_NUMBER}(?=[,}}]))'


def to_payload(*fields: Column | str) -> Column:
    """Serialize fields in order as compact JSON, with UTC millisecond timestamps and no nulls."""
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def parse_payload(text: Column) -> Column:
    """Parse JSON with ``schemas.PAYLOAD_SCHEMA``. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema(PAYLOAD_SCHEMA, faulty=STRING), _READ_OPTIONS)


def needs_strict_parsing(payload: Column, raw: Column) -> Column:
    """Check whether ``parse_payload`` may have parsed the ``raw`` bytes incorrectly.

    That parser ignores trailing content, accepts strings like "+INF" as numbers, and keeps the
    earlier value when a duplicate key has the wrong type. It also reformats numbers in string
    fields, and fails on very long ones.
    """
    has_infinity = F.array_contains(
        F.array(*(F.abs(payload[name]) for name in MEASURE_COLUMNS)), float("inf")
    )
    needs_reparse = (
        _without_last_byte(raw).contains("}")
        | has_infinity
        | payload["faulty"].isNotNull()
    )
    for name in PAYLOAD_SCHEMA.names:
        if name not in (*MEASURE_COLUMNS, *TIME_FIELDS):
            needs_reparse |= (payload[name] < ":") & payload[name].rlike(
                _RESPELLED_NUMBER
            )
    return needs_reparse


def _without_last_byte(raw: Column) -> Column:
    """Drop the last byte. Any remaining ``}`` is inside the object or precedes trailing content."""
    return F.substr(raw, F.lit(1), F.length(raw) - 1).cast("string")


def may_exceed_limits(raw: Column, limits: Mapping[str, float]) -> Column:
    """Prefilter unparsed bytes, returning false only if no measure can exceed its limit.

    In an object without nesting or escapes, the last occurrence of a key determines its value.
    """
    text = _without_last_byte(raw)
    is_candidate = text.contains("}") | raw.cast("string").contains("\\")
    for name, limit in limits.items():
        colon_and_value = F.substring_index(
            F.substring_index(text, f'"{name}"', -1), ",", 1
        )
        value = F.substr(colon_and_value, F.lit(2)).try_cast("double")
        is_candidate |= F.coalesce(value > limit, F.lit(True))
    return is_candidate


def event_time(payload: Column, pattern: str = DEVICE_TIME_PATTERN) -> Column:
    """Return the timestamp from the first of the payload's time fields that parses."""
    return F.coalesce(*(parse_time(payload[name], pattern) for name in TIME_FIELDS))


def is_plainly_valid(text: Column) -> Column:
    """Check for a valid payload in the standard device layout. False does not imply invalid."""
    return (
        F.regexp_extract(text, _USUAL_LAYOUT, 1).try_cast("timestamp_ltz").isNotNull()
    )


def outline(text: Column) -> Column:
    """Normalize a payload by emptying strings and truncating numbers to one digit.

    Normalization stops at the first nonstandard field. Field names, JSON types and validity are
    preserved, and millions of messages share the same normalized form.
    """
    return F.regexp_replace(text, _NEXT_PLAIN_FIELD, "$1$2$2$3")


def parse_json_tokens(text: Column) -> Column:
    """Parse the objects in ``text`` into maps of *tokens*, values that retain their JSON type.

    Spark returns the string "17" and the number 17 as the same text, so before parsing, strings are
    prefixed with a type marker and numbers are quoted with a different one. The text is wrapped in
    an array that ends with a sentinel object, so any content after the first object either causes
    a parse error or displaces the sentinel from index 1.
    """
    tagged = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARK}$1')
    wrapped = F.concat(F.lit("["), tagged, F.lit(',{"end":0}]'))
    quoted = F.regexp_replace(wrapped, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    return F.from_json(quoted, ArrayType(MapType(STRING, STRING)), _READ_OPTIONS)


def single_object_or_null(objects: Column) -> Column:
    """Return the fields if ``parse_json_tokens`` read exactly one complete object, else null."""
    return F.when(F.get(objects, 1)["end"] == f"{_NUMBER_MARK}0", F.get(objects, 0))


def build_strict_payload(tokens: Column, lenient_payload: Column) -> Column:
    """Build a payload from a struct of tokens, taking nested values from ``lenient_payload``."""

    def decode_field(name: str) -> Column:
        token = tokens[name]
        if name in MEASURE_COLUMNS:
            return F.when(
                is_measure(token), _strip_type_marker(token).try_cast("double")
            )
        return F.when(token.rlike(r"^[\[{]"), lenient_payload[name]).otherwise(
            _strip_type_marker(token)
        )

    columns = (decode_field(name).alias(name) for name in PAYLOAD_SCHEMA.names)
    return F.struct(*columns, F.lit(None).cast(STRING).alias("faulty"))


def _strip_type_marker(token: Column) -> Column:
    return F.regexp_replace(token, f"^[{_STRING_MARK}{_NUMBER_MARK}]", "")


def field(fields: Column, name: str) -> Column:
    """Return the token of a field's last occurrence, or null if it is missing or JSON null."""
    reversed_keys = F.reverse(F.map_keys(fields))
    position = F.array_position(reversed_keys, _STRING_MARK + name).cast("int")
    return F.get(F.map_values(fields), F.size(fields) - position)


def field_entries(fields: Column) -> Column:
    """Return an array of (key, value) tokens, keeping the last occurrence of duplicate keys."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduped_entries = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry.key)
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduped_entries
    )


def string_value(token: Column) -> Column:
    """Return the value of a string token, or null for other token types."""
    return F.when(
        token.startswith(_STRING_MARK), F.substr(token, F.lit(len(_STRING_MARK) + 1))
    )


def json_type(token: Column) -> Column:
    """Return a token's JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARK), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_measure(token: Column) -> Column:
    """Check whether the token is a number or the string "NaN", "Infinity" or "-Infinity"."""
    return token.rlike(_MEASURE_TOKEN)


def number_value(token: Column) -> Column:
    """Parse a quoted or unquoted numeric token as a double. Return null for other tokens."""
    text = _strip_type_marker(token)
    return F.when(
        text.rlike(r"^-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"), text.try_cast("double")
    )
