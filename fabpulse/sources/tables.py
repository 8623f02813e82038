"""Readers for tables in a data directory, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fabpulse.operators.events import parse_messages
from fabpulse.schemas import (
    COMMITTED_OFFSET_SCHEMA,
    EVENT_SCHEMA,
    KPI_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.storage.files import FileSystemClient

STORED_KPI_SCHEMA = schema(KPI_SCHEMA, kpi_date=STRING, kpi_hour=STRING)
QUARANTINED_EVENT_SCHEMA = schema(EVENT_SCHEMA, reason=STRING, written_at=TIMESTAMP)
QUALITY_LOG_SCHEMA = schema(
    run_id=LONG,
    epoch_id=LONG,
    n_rows=LONG,
    out_of_range_temp=LONG,
    missing_key=LONG,
    written_at=TIMESTAMP,
)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(_path(data_dir, table))


def get_event_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the file-backed topic of retained device messages."""
    return FolderTopic(spark, _path(data_dir, "sensor_events"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from the event topic."""
    return get_event_topic(spark, data_dir).read()


def read_topic_events(
    spark: SparkSession, data_dir: str, *keep_columns: str
) -> DataFrame:
    """Read and parse the event topic, retaining the message columns in ``keep_columns``."""
    return parse_messages(read_messages(spark, data_dir), *keep_columns)


def alert_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the file-backed topic of retained alert messages."""
    return FolderTopic(spark, _path(data_dir, "sensor_alerts"))


def read_published_alerts(
    spark: SparkSession, data_dir: str, *keep_columns: str
) -> DataFrame:
    """Read and parse the alert topic, retaining the message columns in ``keep_columns``."""
    return parse_messages(alert_topic(spark, data_dir).read(), *keep_columns)


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event topic's committed offsets for each consumer and batch."""
    return _read_table(spark, data_dir, "consumer_offsets", COMMITTED_OFFSET_SCHEMA)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unfiltered event history."""
    return _read_table(spark, data_dir, "sensor_readings", EVENT_SCHEMA)


def curated_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated KPIs, renaming the partition columns to ``date`` and ``hour``."""
    kpis = _read_table(spark, data_dir, "curated_kpis", STORED_KPI_SCHEMA)
    return kpis.withColumnsRenamed({"kpi_date": "date", "kpi_hour": "hour"})


def list_curated_partitions(spark: SparkSession, data_dir: str) -> list[str]:
    """List the curated KPI table's date/hour partition directories, if it has any."""
    subdirs = FileSystemClient(spark).folders(_path(data_dir, "curated_kpis"), depth=2)
    return [subdir for subdir in subdirs if fnmatch(subdir, "kpi_date=*/kpi_hour=*")]


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quarantined events, each with its rejection ``reason``."""
    return _read_table(spark, data_dir, "quarantined_events", QUARANTINED_EVENT_SCHEMA)


def read_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data quality summaries, one row per batch attempt."""
    return _read_table(spark, data_dir, "dq_summaries", QUALITY_LOG_SCHEMA)
