"""Numeric helpers for sensor data whose semantics differ slightly from Spark's built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this scaled magnitude, doubles are spaced too far apart for rounding to change them.
_MAX_EXACT_INTEGER = 2.0**53


def is_finite(value: Column | str) -> Column:
    """Return true unless ``value`` is NaN or infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Exact over the 64-bit integer range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array by binary search. Return 0 for null."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_bit = F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double half-to-even based on its exact binary value, matching the producers.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so 2.675
    (actually 2.67499...) becomes 2.68. Here, if the scaled value ends in .5, the tie is broken by
    the sign of the multiplication's rounding error, computed exactly with Dekker's split.
    """
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_correction = F.when(
        (F.abs(scaled % 1) == 0.5) & (error != 0), F.signum(error) / 2
    )
    rounded = F.signum(value) * F.abs(
        F.rint(F.coalesce(scaled + tie_correction, scaled))
    )
    return F.when(F.abs(scaled) < _MAX_EXACT_INTEGER, rounded / scale).otherwise(value)
