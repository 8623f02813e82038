"""Data quality and alert rules that classify events as clean, alerting or invalid.

The rules rely on Spark ordering NaN above every number: a NaN temperature is out of range, and a
NaN vibration raises an alert. Rules never evaluate to null, so they are safe to negate and count.
Expressions are cached per set of limits because streaming queries reuse them in every micro-batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits

INVALID_TEMP = "invalid_temp"
MISSING_KEY = "missing_key"


def _null_as_false(condition: Column) -> Column:
    return condition.eqNullSafe(True)


@cache
def is_clean(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check that the event has a timestamp and null or in-range measures. Device id is optional."""
    temperature = F.col("temperature_c")
    vibration = F.col("vibration_g")
    in_range = (temperature > limits.min_temperature_c) & (
        temperature < limits.max_temperature_c
    )
    return (
        F.col("event_ts").isNotNull()
        & (temperature.isNull() | in_range)
        & (vibration.isNull() | (vibration >= 0))
    )


@cache
def is_hot(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether the temperature is strictly above the alert threshold."""
    return _null_as_false(F.col("temperature_c") > limits.hot_c)


@cache
def is_vibrating(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether the vibration is strictly above the alert threshold."""
    return _null_as_false(F.col("vibration_g") > limits.vibration_g)


@cache
def is_alert(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether either alert threshold is exceeded, ignoring the device-reported status."""
    return is_hot(limits) | is_vibrating(limits)


@cache
def has_invalid_temperature(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check for an out-of-range temperature. Boundary values are neither invalid nor clean."""
    temperature = F.col("temperature_c")
    return _null_as_false(
        ~temperature.between(limits.min_temperature_c, limits.max_temperature_c)
    )


@cache
def has_missing_key() -> Column:
    """Check for a null timestamp or device id. An empty device id does not count as missing."""
    return F.col("event_ts").isNull() | F.col("device_id").isNull()


def quarantine_rules(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the quarantine predicates keyed by reason. An event can match both."""
    return {
        INVALID_TEMP: has_invalid_temperature(limits),
        MISSING_KEY: has_missing_key(),
    }


@cache
def is_quarantined(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether the event matches at least one quarantine rule."""
    return has_invalid_temperature(limits) | has_missing_key()


def status_name(hot: Column, vibrating: Column) -> Column:
    """Map the alert flags to OK, HOT, VIB or HOT_VIB."""
    return (
        F.when(hot & vibrating, "HOT_VIB")
        .when(hot, "HOT")
        .when(vibrating, "VIB")
        .otherwise("OK")
    )


def derived_status(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Derive an event's status from its measures."""
    return status_name(is_hot(limits), is_vibrating(limits))


def classify_event(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return the event's first validation failure reason, or 'clean' if there is none."""
    bounds = (limits.min_temperature_c, limits.max_temperature_c)
    return (
        F.when(F.col("event_ts").isNull(), "no_time")
        .when(has_invalid_temperature(limits), INVALID_TEMP)
        .when(F.col("temperature_c").isin(*bounds), "boundary_temp")
        .when(F.col("vibration_g") < 0, "negative_vibration")
        .otherwise("clean")
    )
