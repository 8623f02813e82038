"""Skew-tolerant window operations on long ordered series.

``Window.partitionBy("device_id")`` would send the busiest device, perhaps a third of all rows, to
a single task. These helpers split each series into *blocks*, do the row-level work within each
block, and combine only one or two rows per block across the series. A ``block`` is any expression
that is non-decreasing in the sort order, usually a time bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fabpulse.functions.times import shift_time, period_index

# Block duration for raw readings. One week of a device's data spans about 2,000 blocks.
READING_BLOCK = timedelta(minutes=5)
# Sorting this many narrow rows takes about 100 MB.
SORTED_ROWS_PER_TASK = 500_000
# Skew threshold. Blocks up to this size are a small fraction of a task, so tasks stay balanced.
CROWDED_BLOCK_ROWS = SORTED_ROWS_PER_TASK // 20

_COPIES_PER_TASK = 100_000
_KEY_BUCKETS = 4096


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame, from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_join_key(block: Column) -> Column:
    """Make a block number non-nullable for joining rows to their own aggregates.

    With a nullable join key, Spark adds a null filter to one side's scan. The two subplans then no
    longer match, so the shared input is computed twice instead of being reused.
    """
    return F.coalesce(block, F.lit(0))


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs of the adjacent rows' ``columns``, null at series ends.

    ``order_col`` must be unique within ``keys``. For short series, such as a single block or
    per-block totals, pass ``block=None`` to avoid a shuffle.
    """
    row_struct = F.struct(*columns)
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    if block is None:
        return rows.withColumns(
            {
                "previous": F.lag(row_struct).over(series_window),
                "next": F.lead(row_struct).over(series_window),
            }
        )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    blocked_df = rows.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "next": F.lead(row_struct).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    boundary_df = blocked_df.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(row_struct).over(series_window)),
            "next": F.coalesce("next", F.lead(row_struct).over(series_window)),
        }
    )
    return blocked_df.filter(~is_boundary).unionByName(boundary_df).drop("_block")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and the series total ``total_<c>``.

    ``order_col`` must be unique within ``keys``, and neither may be null.
    """
    blocked_df = rows.withColumn("_block", as_join_key(block))
    series_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_frame = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_block",
            *(
                F.sum(name).over(preceding_frame).alias(f"running_{name}")
                for name in columns
            ),
            *(F.sum(name).over(full_frame).alias(f"total_{name}") for name in columns),
        )
    )
    block_window = so_far(Window.partitionBy(*keys, "_block").orderBy(order_col))
    running_totals = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(name).over(block_window)
        for name in columns
    }
    return (
        blocked_df.join(offsets, [*keys, "_block"])
        .withColumns(running_totals)
        .drop("_block")
    )


def value_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value: str,
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null ``value`` (gaps and islands).

    Returns ``keys``, ``value``, ``run_start``, ``run_end``, ``length`` and ``next_start``, the
    start of the following run. ``order_col`` must be unique within ``keys``.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    value_changed = ~F.col(value).eqNullSafe(F.lag(value).over(block_window))
    partial_runs = (
        rows.withColumn("_block", block)
        .withColumns(
            {"_changed": value_changed, "_next": F.lead(order_col).over(block_window)}
        )
        .withColumn("_piece", F.count_if("_changed").over(so_far(block_window)))
        .groupBy(*keys, "_block", "_piece", value)
        .agg(
            F.min(order_col).alias("run_start"),
            F.max(order_col).alias("run_end"),
            F.count("*").alias("length"),
            F.max_by("_next", order_col).alias("next_start"),
        )
    )
    # Only a block's first and last runs can cross its boundaries. They are merged in one window
    # partition per series (null ``_lane``), while interior runs stay partitioned by block.
    is_first_in_block = F.col("_piece") == 1
    is_boundary = is_first_in_block | F.col("next_start").isNull()
    meets_min_length = F.col("length") >= min_length
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
    continues_run = is_first_in_block & F.col(value).eqNullSafe(
        F.lag(value).over(merge_window)
    )
    return (
        partial_runs.filter(is_boundary | meets_min_length)
        .withColumn("_lane", F.when(~is_boundary, F.col("_block")))
        .withColumns(
            {
                "_changed": ~continues_run,
                "next_start": F.coalesce(
                    "next_start", F.lead("run_start").over(merge_window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_changed").over(so_far(merge_window)))
        .groupBy(*keys, "_lane", "_run", value)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("length").alias("length"),
            F.max_by("next_start", "run_start").alias("next_start"),
        )
        .filter(meets_min_length)
        .drop("_lane", "_run")
    )


def with_lookback(
    rows: DataFrame, time: str, block: timedelta, reach: timedelta
) -> DataFrame:
    """Add a ``block`` number, and replicate into each block the rows up to ``reach`` before it.

    A window partitioned by block then has the full lookback for its rows. Replicated rows are
    flagged with ``lent`` and should be dropped after the window is applied.
    """
    blocks = F.sequence(
        period_index(time, block), period_index(shift_time(time, reach), block)
    )
    return rows.withColumn("block", F.explode(blocks)).withColumn(
        "lent", F.col("block") != period_index(time, block)
    )


def count_and_detect_skew(
    rows: DataFrame, keys: Sequence[str], block: Column
) -> tuple[int, Column]:
    """Return the row count and a predicate matching all ``keys`` with an oversized ``block``.

    Scans ``rows`` eagerly. Keys are counted in hash buckets to keep the predicate small at any
    cardinality, so it also matches keys that share a bucket with a skewed key.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS))
    block_sizes = rows.groupBy(bucket.alias("bucket"), block).count()
    bucket_if_skewed = F.when(F.col("count") > CROWDED_BLOCK_ROWS, F.col("bucket"))
    n_rows, skewed_buckets = block_sizes.agg(
        F.sum("count"), F.collect_set(bucket_if_skewed)
    ).first()
    return n_rows or 0, bucket.isin(skewed_buckets)


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys``, scaling the partition count to limit task size.

    By default, Spark sizes tasks by compressed bytes and caps their number at
    ``spark.sql.shuffle.partitions``, but each sort in a task holds all of its rows uncompressed.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(n_rows / SORTED_ROWS_PER_TASK)), *keys
    )


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each row ``count`` times, splitting very large counts across tasks."""
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count) - 1, F.lit(_COPIES_PER_TASK)
    )
    chunk_size = F.least(F.col(count) - F.col("_first"), F.lit(_COPIES_PER_TASK)).cast(
        "int"
    )
    chunks = rows.withColumn("_first", F.explode(chunk_starts))
    # Set the partition count explicitly, since the small shuffle size understates the work.
    n_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(n_partitions, *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count, "_first", "_copy")
    )
