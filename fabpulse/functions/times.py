"""UTC timestamp arithmetic and payload timestamp formats.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Window duration of the curated KPI table.
KPI_WINDOW = timedelta(seconds=30)

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
# Device format: up to three fractional digits, then Z, +HH or +HHmm.
DEVICE_TIME_PATTERN = _DATETIME_PATTERN + r"(?:\.\d{1,3})?(?:Z|[+-]\d\d(?:\d\d)?)"
# Recovery format: also accepts up to six fractional digits and +HH:mm.
LENIENT_TIME_PATTERN = _DATETIME_PATTERN + r"(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::?\d\d)?)"
# Output format: UTC with exactly three fractional digits.
PUBLISHED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_time(text: Column, pattern: str = DEVICE_TIME_PATTERN) -> Column:
    """Parse ``text`` as a timestamp. Return null if it is invalid or does not match ``pattern``.

    Casting is cheaper than parsing with a format, which throws and catches an exception for every
    malformed value.
    """
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast("timestamp_ltz"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``ts``; negative before 1970."""
    return floor_div(F.unix_micros(ts), to_micros(length))


def period_start(ts: Column | str, length: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(length)))
    )


def shift_time(ts: Column | str, delta: timedelta) -> Column:
    """Shift ``ts`` by a fixed duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def hour_folder(hour: int) -> str:
    """Return the ``date=.../hour=...`` partition path for an hourly ``period_index``."""
    return f"date={np.datetime64(hour, 'h')}".replace("T", "/hour=")


def hour_partition_columns(ts: Column | str) -> dict[str, Column]:
    """Return the ``date`` (yyyy-MM-dd) and ``hour`` (HH) partition columns for a timestamp."""
    return {
        "date": utc_day(ts).cast("string"),
        "hour": F.lpad(
            F.pmod(period_index(ts, HOUR), F.lit(24)).cast("string"), 2, "0"
        ),
    }
