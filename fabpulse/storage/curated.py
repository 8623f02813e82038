"""KPI table maintenance: backfills, upserts, compaction and rollups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.times import DAY, HOUR, MINUTE
from fabpulse.operators.events import filter_valid_events
from fabpulse.operators.kpis import (
    kpis_to_partial_aggregates,
    roll_up,
    windowed_kpis,
    with_hour_partitions,
)
from fabpulse.operators.lookup import LookupTable
from fabpulse.schemas import CURATED_SCHEMA, DOUBLE, LONG, STRING, TIMESTAMP, schema
from fabpulse.storage.partitioned import PartitionedTable

ROWS_PER_FILE = 5_000_000

# Rollup tiers, finest grain first. Each period is a multiple of the previous one.
ROLLUP_TIERS: dict[str, timedelta] = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}

ROLLUP_SCHEMA = schema(
    device_id=STRING,
    period_start=TIMESTAMP,
    n_events=LONG,
    avg_temperature_c=DOUBLE,
    max_vibration_g=DOUBLE,
    temperature_sum=DOUBLE,
    temperature_weight=LONG,
    date=STRING,
)

# The ID and action of the last merge that wrote a row. Both are null for rows no merge wrote.
_AUDIT_SCHEMA = schema(merge_id=STRING, action=STRING)


class CuratedTable:
    """A KPI table partitioned by ``date`` and ``hour``.

    The streaming KPI sink tracks its files in a metadata log, so its directory is never modified
    here. Backfills and upserts for it go to ``<path>_corrections`` and are merged on read.
    Streamed windows later than an hour's last corrected window remain visible.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, CURATED_SCHEMA)
        self._is_streamed = self._table.is_streamed()
        corrections = PartitionedTable(
            spark, f"{path.rstrip('/')}_corrections", CURATED_SCHEMA
        )
        self._changed = corrections if self._is_streamed else self._table
        self._audited = PartitionedTable(
            spark, self._changed.path, schema(CURATED_SCHEMA, _AUDIT_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return all rows, with ``date`` and ``hour`` formatted as in the partition paths."""
        return self._with_streamed(self._changed.read())

    def newest_hour(self) -> tuple[str, str] | None:
        """Return the latest non-empty ``(date, hour)`` without scanning earlier partitions."""
        return find_latest_nonempty_partition(
            self.read(), self._table.partitions() + self._changed.partitions()
        )

    def hours(self) -> DataFrame:
        """Return ``n_files``, ``n_rows`` and total ``n_events`` for each hourly partition."""
        return self._table.file_counts(F.sum("n_events").alias("n_events"))

    def append(self, kpis: DataFrame) -> CuratedTable:
        """Append KPIs that already have ``date`` and ``hour`` columns."""
        self._table.finish_interrupted()
        self._table.append(kpis)
        return self

    def replace_hours(self, kpis: DataFrame) -> CuratedTable:
        """Overwrite the hourly partitions in ``kpis``. Each task writes one file per partition."""
        self._changed.finish_interrupted()
        self._changed.replace_partitions(kpis)
        return self

    def backfill(
        self,
        events: DataFrame,
        window: str = "30 seconds",
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        """Recompute KPIs from the valid rows in ``events`` and overwrite the affected hours."""
        recomputed_df = with_hour_partitions(
            windowed_kpis(filter_valid_events(events, limits=limits), window)
        )
        self.replace_hours(self._changed.balanced(recomputed_df))

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert one row per device and window, rewriting only the affected partitions.

        An update replaces all existing rows with its key; ``device_id`` matching is null-safe.
        Returns the full table with an ``action`` column: 'updated', 'inserted' or 'kept'.
        """
        merge_id = uuid.uuid4().hex
        source_df = with_hour_partitions(updates_df).withColumn(
            "merge_id", F.lit(merge_id)
        )
        self._audited.merge(
            merge_id,
            source_df,
            lambda old_df, new_df: _apply_upserts(
                self._with_streamed(old_df, new_df), new_df
            ),
        )
        action = F.when(F.col("merge_id") == merge_id, F.col("action")).otherwise(
            "kept"
        )
        audited_df = self._with_streamed(self._audited.read())
        return audited_df.select(*CURATED_SCHEMA.names, action.alias("action"))

    def compact(
        self,
        into: CuratedTable | None = None,
        date: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> DataFrame:
        """Compact all hourly partitions, or only those of ``date``, dropping exact duplicates.

        Overwrites those partitions in place, or in the table ``into``. Old files remain until the
        new ones are complete. Returns each partition's pre-compaction ``n_files`` and ``n_rows``.
        A streaming sink's table can only be compacted into another table, corrections included.
        """
        target = (into or self)._table
        self._table.finish_interrupted()
        target.finish_interrupted()
        date_filter = F.lit(True) if date is None else F.col("date") == date
        stats_before = LookupTable.of(self._table.file_counts().filter(date_filter))
        deduped_df = stats_before.join(
            self.read().filter(date_filter).distinct(), ["date", "hour"], "left"
        )
        n_files = F.least("n_files", F.ceil(F.col("n_rows") / rows_per_file))
        file_bucket = F.pmod(F.xxhash64(*CURATED_SCHEMA.names), n_files)
        target.replace_partitions(deduped_df.repartition("date", "hour", file_bucket))
        return stats_before.rows

    def _with_streamed(
        self, corrections_df: DataFrame, hours_df: DataFrame | None = None
    ) -> DataFrame:
        """Union in streamed rows not superseded by corrections, optionally only for ``hours_df``."""
        if not self._is_streamed:
            return corrections_df
        streamed_df = self._table.read()
        if hours_df is not None:
            streamed_df = streamed_df.join(
                hours_df.select("date", "hour").distinct(), ["date", "hour"]
            )
        cutoffs_df = corrections_df.groupBy("date", "hour").agg(
            F.max("window_start").alias("covered")
        )
        is_newer = F.col("covered").isNull() | (
            F.col("window_start") > F.col("covered")
        )
        newer_df = (
            streamed_df.join(cutoffs_df, ["date", "hour"], "left")
            .filter(is_newer)
            .drop("covered")
        )
        return corrections_df.unionByName(newer_df, allowMissingColumns=True)


def find_latest_nonempty_partition(
    kpis: DataFrame, partitions: Iterable[str]
) -> tuple[str, str] | None:
    """Return the latest non-empty ``(date, hour)`` in ``partitions`` without scanning earlier ones."""
    for partition in sorted(set(partitions), reverse=True):
        date, hour = (segment.partition("=")[2] for segment in partition.split("/"))
        if not kpis.filter((F.col("date") == date) & (F.col("hour") == hour)).isEmpty():
            return date, hour
    return None


def _apply_upserts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    join_condition = F.col("device_id").eqNullSafe(F.col("key_device")) & (
        F.col("window_start") == F.col("key_start")
    )

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select("device_id", "window_start").toDF("key_device", "key_start")

    action = F.when(F.col("key_start").isNull(), "inserted").otherwise("updated")
    upserted_df = updates_df.join(
        select_keys(existing_df).distinct(), join_condition, "left"
    ).withColumn("action", action)
    unchanged_df = existing_df.join(select_keys(updates_df), join_condition, "anti")
    return unchanged_df.unionByName(upserted_df.select(*existing_df.columns))


def write_rollup_tiers(kpis: DataFrame, root: str) -> DataFrame:
    """Write a date-partitioned table per tier under ``root``; return their union with ``grain``.

    Exact duplicates are dropped. Only the finest tier reads ``kpis``; each later tier aggregates
    the previous one, which is much smaller. Dates absent from ``kpis`` keep their rows.
    """
    source_df = kpis_to_partial_aggregates(kpis.distinct())
    time_col = "window_start"
    tier_dfs = []
    for grain, period in ROLLUP_TIERS.items():
        table = PartitionedTable(
            kpis.sparkSession, f"{root}/{grain}", ROLLUP_SCHEMA, ["date"]
        )
        table.finish_interrupted()
        rollup_df = with_hour_partitions(
            roll_up(source_df, time_col, period), "period_start"
        )
        table.replace_partitions(table.balanced(rollup_df))
        source_df, time_col = table.read(), "period_start"
        tier_dfs.append(source_df.select(F.lit(grain).alias("grain"), "*"))
    return reduce(DataFrame.unionByName, tier_dfs)
