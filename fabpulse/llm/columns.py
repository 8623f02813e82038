"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import BATCH_BYTES, bounded_slices, numbers


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, preserving nulls."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(to_valid_utf8(text), F.lit(""))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample(df: DataFrame, size: int, total_rows: int, *columns: str) -> DataFrame:
    """Sample up to ``size`` of ``total_rows`` rows by hash, pre-filtering to limit the shuffle."""
    fraction = (size + 4 * size**0.5) / max(total_rows, 1)
    return (
        df.filter(deterministic_uniform(*columns) < fraction)
        .orderBy(deterministic_uniform(*columns))
        .limit(size)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a scalar Arrow UDF to text in batches of ``batch_bytes``, treating null as empty."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        chunks = bounded_slices(numbers(pc.binary_length(texts)), batch_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Marked nondeterministic so the optimizer does not evaluate it in both filter and projection.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        text_or_empty(text)
    )
