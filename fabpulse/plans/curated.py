"""Reporting and maintenance jobs for the curated KPI table. Jobs that modify it work on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.operators import kpis, quality
from fabpulse.operators.events import filter_valid_events
from fabpulse.plans import sql
from fabpulse.sources import tables
from fabpulse.storage.curated import (
    CuratedTable,
    find_latest_nonempty_partition,
    write_rollup_tiers,
)
from fabpulse.storage.workspace import make_unique_path

_STORED_NAMES = {"date": "kpi_date", "hour": "kpi_hour"}
_FILES_PER_HOUR = 3


def _create_curated_table(spark: SparkSession) -> CuratedTable:
    return CuratedTable(spark, make_unique_path(spark, "curated"))


def latest_kpi_report(
    spark: SparkSession,
    data_dir: str,
    date_and_hour: tuple[str, str] | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the latest device windows in an hourly partition, by default the most recent one.

    Rows are sorted newest first and then by device, with mean temperature rounded to two decimals.
    ``date_and_hour`` uses the partition directory format, e.g. ('2026-03-08', '07').
    """
    kpis_df = tables.curated_kpis(spark, data_dir)
    partition = date_and_hour or find_latest_nonempty_partition(
        kpis_df, tables.list_curated_partitions(spark, data_dir)
    )
    return kpis.latest_windows(kpis_df, partition, limit)


LATEST_KPI_REPORT_SQL = f"""
WITH {sql.KPIS_CTE}
SELECT window_start, window_end, device_id, n_events,
    coalesce(round(try_cast(avg_temperature_c::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
        avg_temperature_c) AS avg_temperature_c,
    max_vibration_g
FROM (
    SELECT * FROM kpis WHERE [kpi_date, kpi_hour] = (SELECT max([kpi_date, kpi_hour]) FROM kpis)
    ORDER BY window_start DESC, device_id NULLS FIRST, n_events, avg_temperature_c NULLS FIRST,
        max_vibration_g NULLS FIRST, window_end
    LIMIT 50
)
"""


def curated_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly partitions with duplicate, conflicting or misplaced rows, and the fix for each.

    Run this before compaction and backfills to rewrite only the affected partitions.
    """
    audit_df = quality.find_kpi_partitions_to_repair(
        tables.curated_kpis(spark, data_dir)
    )
    return audit_df.withColumnsRenamed(_STORED_NAMES)


CURATED_TABLE_AUDIT_SQL = f"""
WITH {sql.KPIS_CTE}, judged AS (
    SELECT *, kpis AS version, {sql.partition_columns("window_start")},
        count(DISTINCT kpis) OVER (PARTITION BY kpi_date, kpi_hour, device_id, window_start) > 1
            AS has_rivals,
        window_start = {sql.time_bucket("30 seconds", "window_start")}
            AND window_end = window_start + INTERVAL '30 seconds' AS on_grid
    FROM kpis
)
SELECT kpi_date, kpi_hour, count(*) AS n_rows, count(*) - count(DISTINCT version) AS n_copies,
    count(DISTINCT (device_id, window_start)) FILTER (WHERE has_rivals) AS n_conflicts,
    {sql.count_if('NOT on_grid OR "date" <> kpi_date OR "hour" <> kpi_hour')} AS n_misplaced,
    if(n_conflicts + n_misplaced > 0, 'backfill', 'compact') AS remedy
FROM judged GROUP BY kpi_date, kpi_hour HAVING n_copies + n_conflicts + n_misplaced > 0
"""


def kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill KPIs from historical readings and return the updated table.

    Each hourly partition with at least one valid reading is fully overwritten. Files in other
    partitions are untouched, and the job is idempotent.
    """
    table = _create_curated_table(spark).append(tables.curated_kpis(spark, data_dir))
    table.backfill(tables.readings(spark, data_dir))
    return table.read().withColumnsRenamed(_STORED_NAMES)


KPI_BACKFILL_SQL = f"""
WITH {sql.KPIS_CTE}, {sql.READINGS_CTE}, recomputed AS (
    SELECT *, {sql.partition_columns("window_start", "kpi_date", "kpi_hour")}
    FROM ({sql.device_window_kpis("clean_readings")})
)
SELECT * FROM recomputed
UNION ALL BY NAME SELECT * FROM kpis ANTI JOIN recomputed USING (kpi_date, kpi_hour)
"""


def kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute KPIs from historical readings and upsert them by device and window.

    Unlike a backfill, this preserves the other windows in a partition. Returns the whole table with
    an ``action`` for each row: 'updated', 'inserted' or 'kept'.
    """
    existing_df = kpis.with_hour_partitions(tables.curated_kpis(spark, data_dir))
    updates_df = kpis.windowed_kpis(
        filter_valid_events(tables.readings(spark, data_dir))
    )
    return (
        _create_curated_table(spark)
        .append(existing_df)
        .upsert(updates_df)
        .drop("date", "hour")
    )


KPI_UPSERT_SQL = f"""
WITH {sql.KPIS_CTE}, {sql.READINGS_CTE}, changes AS ({sql.device_window_kpis("clean_readings")})
SELECT *, if(EXISTS (
    FROM kpis k
    WHERE k.device_id IS NOT DISTINCT FROM c.device_id AND k.window_start = c.window_start
), 'updated', 'inserted') AS action FROM changes c
UNION ALL BY NAME
SELECT * EXCLUDE (kpi_date, kpi_hour), 'kept' AS action FROM kpis k
ANTI JOIN changes c
    ON k.device_id IS NOT DISTINCT FROM c.device_id AND k.window_start = c.window_start
"""


def curated_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each hourly partition, drop exact duplicates, and report before and after counts.

    Rows for the same device and window that differ in any column are all kept. Old files remain
    until the new ones are complete, so an interrupted run loses no data. The table is first written
    with several files per partition to mimic streaming output, then compacted in place.
    """
    kpis_df = tables.curated_kpis(spark, data_dir)
    file_bucket = F.pmod(F.hash(*kpis_df.columns), F.lit(_FILES_PER_HOUR))
    table = _create_curated_table(spark).replace_hours(
        kpis_df.repartition("date", "hour", file_bucket)
    )
    stats_before_df = table.compact()
    return (
        stats_before_df.select("date", "hour", F.col("n_rows").alias("rows_before"))
        .join(table.hours(), ["date", "hour"])
        .select(
            "date",
            "hour",
            "rows_before",
            F.col("n_rows").alias("rows_after"),
            "n_events",
            F.col("n_files").alias("files_after"),
        )
        .withColumnsRenamed(_STORED_NAMES)
    )


# An hourly partition is split into multiple files only above five million rows.
CURATED_COMPACTION_SQL = """
SELECT kpi_date, kpi_hour, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    sum(n_events)::BIGINT AS n_events, 1::BIGINT AS files_after
FROM (SELECT *, count(*) AS copies FROM curated_kpis GROUP BY ALL) GROUP BY kpi_date, kpi_hour
"""


def kpi_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored KPIs into five-minute, hourly and daily tables for long-term retention.

    Exact duplicates count once. Finite mean temperatures are weighted by event count, so totals are
    consistent across every ``grain``.
    """
    tiers_df = write_rollup_tiers(
        tables.curated_kpis(spark, data_dir), make_unique_path(spark, "tiers")
    )
    return tiers_df.drop("temperature_sum", "temperature_weight", "date")


KPI_ROLLUP_TIERS_SQL = f"""
WITH {sql.KPIS_CTE}, placed AS (
    SELECT *, unnest(['5min', 'hour', 'day']) AS grain, unnest([
        {sql.time_bucket("5 minutes", "window_start")}, {sql.time_bucket("1 hour", "window_start")},
        {sql.time_bucket("1 day", "window_start")}
    ]) AS period_start
    FROM (SELECT DISTINCT * FROM kpis)
)
SELECT grain, device_id, period_start, sum(n_events)::BIGINT AS n_events,
    sum(avg_temperature_c * n_events) FILTER (WHERE isfinite(avg_temperature_c))
        / nullif(sum(n_events) FILTER (WHERE isfinite(avg_temperature_c)), 0) AS avg_temperature_c,
    max(max_vibration_g) AS max_vibration_g
FROM placed GROUP BY grain, device_id, period_start
"""
