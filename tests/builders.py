"""Test data builders for events, messages and KPIs."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fabpulse.schemas import CURATED_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from fabpulse.sources.folder_topic import FolderTopic

NAN = float("nan")
INF = float("inf")
NOON = datetime(2025, 8, 17, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as devices send it: ISO 8601 with millisecond precision."""
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_event(
    device_id="a", seconds=0, temperature=70.0, vibration=0.1, site="fab1", line="L01"
) -> tuple:
    """Build a row matching ``schemas.EVENT_SCHEMA``."""
    event_time = None if seconds is None else at(seconds)
    return (device_id, event_time, temperature, vibration, "OK", site, line)


def make_payload(
    device_id="a", seconds=0, temperature=70.0, vibration=0.1, **extra_fields
) -> str:
    """Build a JSON payload, omitting fields that are None."""
    fields = {
        "device_id": device_id,
        "ts": None if seconds is None else format_timestamp(at(seconds)),
        "temperature_c": temperature,
        "vibration_g": vibration,
        **extra_fields,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not None}
    )


def make_kpi(
    device_id="a", seconds=0, temperature=70.0, vibration=0.1, n_events=1
) -> tuple:
    """Build a row matching ``schemas.CURATED_SCHEMA``."""
    window_start = at(seconds)
    partition_values = (f"{window_start:%Y-%m-%d}", f"{window_start:%H}")
    return (
        device_id,
        n_events,
        temperature,
        vibration,
        window_start,
        at(seconds + 30),
        *partition_values,
    )


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from rows and a schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of events."""
    return make_df(spark, rows, EVENT_SCHEMA)


def make_kpis_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of KPIs."""
    return make_df(spark, rows, CURATED_SCHEMA)


def _to_bytes(value: str | bytes | None) -> bytes | None:
    return value.encode() if isinstance(value, str) else value


def make_messages_df(
    spark: SparkSession, values: Iterable[str | bytes | None], key=None
) -> DataFrame:
    """Build a DataFrame of messages from one topic partition, with offsets starting at 0."""
    rows = [
        (_to_bytes(key), _to_bytes(value), 0, offset, NOON)
        for offset, value in enumerate(values)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


class FolderTopicProducer:
    """Publishes messages to a folder topic, one file per call."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.topic = FolderTopic(spark, str(base_dir / "topic")).create()
        self._offsets = itertools.count()

    def send(self, *values: str | bytes | None, partition: int = 0) -> None:
        """Write the messages atomically, so a running stream never reads a partial file."""
        now = datetime.now(UTC)
        rows = [
            (b"key", _to_bytes(value), partition, next(self._offsets), now)
            for value in values
        ]
        temp_path = Path(self.topic.uri, f".{uuid.uuid4().hex}.parquet")
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def list_data_files(table_dir: Path) -> set[str]:
    """Return the paths of a table's non-hidden Parquet files, relative to ``table_dir``."""
    paths = (path.relative_to(table_dir) for path in table_dir.rglob("*.parquet"))
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }
