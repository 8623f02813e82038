"""Run logging: per-batch progress metrics for dashboards, and per-branch lineage.

Both are appended as JSON Lines to directories on shared storage, where any tool can read them.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fabpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from fabpulse.storage.files import FileSystemClient
from fabpulse.storage.workspace import read_folder
from fabpulse.streaming.branch import Branch

PROGRESS_SCHEMA = schema(
    run_id=STRING,
    branch=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    input_rows_per_second=DOUBLE,
    processed_rows_per_second=DOUBLE,
    batch_duration_ms=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    rows_dropped_late=LONG,
    watermark=TIMESTAMP,
    min_latency_ms=LONG,
    max_latency_ms=LONG,
    max_wait_ms=LONG,
)
LINEAGE_SCHEMA = schema(
    run_id=STRING,
    branch=STRING,
    input_dataset=STRING,
    output_dataset=STRING,
    checkpoint=STRING,
    first_batch_id=LONG,
    last_batch_id=LONG,
    input_rows=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=STRING,
    error=STRING,
)

_ARRIVALS_OBSERVATION = "arrivals"
# Spark appends this heading and the full query plan to a query's error message.
_PLAN_HEADING = "=== Streaming Query ==="


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="milliseconds")


@dataclass
class _BranchRunStats:
    started_at: str = field(default_factory=_utc_now_iso)
    first_batch_id: int | None = None
    last_batch_id: int | None = None
    input_rows: int = 0


class RunLog:
    """A ``Monitor`` that writes the ``progress`` and ``lineage`` logs under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, flush_seconds: float = 30.0
    ) -> None:
        self.run_id = uuid.uuid4().hex
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._root = root
        self._flush_seconds = flush_seconds
        self._flushed_at = time.monotonic()
        self._sequence = 0
        self._unwritten: list[dict[str, Any]] = []
        self._records: dict[Branch, _BranchRunStats] = {}
        self._queries: dict[Branch, StreamingQuery] = {}

    def progress(self) -> DataFrame:
        """Return one row of progress metrics per run, branch and batch.

        Latency is measured from broker to output. ``max_wait_ms`` excludes the time before the
        branch started, so it is also meaningful for a backlog or a replay.
        """
        return read_folder(
            self._spark, f"{self._root}/progress", PROGRESS_SCHEMA, "json"
        )

    def lineage(self) -> DataFrame:
        """Return the latest lineage record per run, branch and output.

        ``status`` is 'completed', 'failed' or 'stopped'. It stays 'running' if the process died.
        """
        log_schema = schema(LINEAGE_SCHEMA, sequence=LONG)
        return (
            read_folder(self._spark, f"{self._root}/lineage", log_schema, "json")
            .groupBy("run_id", "branch", "output_dataset")
            .agg(F.max_by(F.struct(*LINEAGE_SCHEMA.names), "sequence").alias("last"))
            .select("last.*")
        )

    def observe(self, stream: DataFrame) -> DataFrame:
        """Attach observed metrics for each batch's earliest and latest broker timestamp."""
        arrival_ms = F.unix_millis("broker_ts")
        bounds = (F.min(arrival_ms).alias("first"), F.max(arrival_ms).alias("last"))
        return stream.observe(_ARRIVALS_OBSERVATION, *bounds)

    def started(self, branch: Branch, query: StreamingQuery) -> None:
        """Record the branch as running."""
        self._queries[branch] = query
        self._records.setdefault(branch, _BranchRunStats())
        self._append("lineage", self._lineage_rows(branch, status="running"))

    def poll(self) -> None:
        """Collect progress from completed batches and flush it periodically."""
        self._collect()
        if time.monotonic() - self._flushed_at >= self._flush_seconds:
            self._flush()

    def ended(self, stopped: Sequence[StreamingQuery]) -> None:
        """Flush the remaining progress and record each branch's final status."""
        self._collect()
        self._flush()
        rows = []
        for branch, query in self._queries.items():
            error = query.exception()
            status = (
                "failed" if error else "stopped" if query in stopped else "completed"
            )
            error_message = (
                str(error).partition(_PLAN_HEADING)[0].strip() if error else None
            )
            rows += self._lineage_rows(
                branch, status=status, ended_at=_utc_now_iso(), error=error_message
            )
        self._append("lineage", rows)
        self._queries.clear()

    def _collect(self) -> None:
        for branch, query in self._queries.items():
            stats = self._records[branch]
            for progress in _get_progress_after(query, stats.last_batch_id):
                if stats.first_batch_id is None:
                    stats.first_batch_id = progress["batchId"]
                stats.last_batch_id = progress["batchId"]
                stats.input_rows += progress["numInputRows"]
                row = _build_progress_row(progress, stats.started_at)
                self._unwritten.append({"branch": branch.consumer.name, **row})

    def _flush(self) -> None:
        self._append("progress", self._unwritten)
        self._unwritten = []
        self._flushed_at = time.monotonic()

    def _lineage_rows(
        self, branch: Branch, **status_fields: str | None
    ) -> list[dict[str, Any]]:
        common_fields = {
            "branch": branch.consumer.name,
            "input_dataset": branch.source.uri,
            "checkpoint": branch.checkpoint,
            "sequence": self._sequence,
            **vars(self._records[branch]),
            **status_fields,
        }
        return [
            {"output_dataset": output, **common_fields}
            for output in branch.consumer.outputs
        ]

    def _append(self, log_name: str, rows: list[dict[str, Any]]) -> None:
        if rows:
            lines = "".join(
                json.dumps({"run_id": self.run_id, **row}) + "\n" for row in rows
            )
            self._files.write_new(
                f"{self._root}/{log_name}/{self.run_id}-{self._sequence}.json", lines
            )
            self._sequence += 1


def _get_progress_after(
    query: StreamingQuery, last_batch_id: int | None
) -> list[dict[str, Any]]:
    """Return progress for batches completed after ``last_batch_id``, excluding idle updates."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId == last_batch_id:
        return []
    return [
        json.loads(progress.json)
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
        and (last_batch_id is None or progress.batchId > last_batch_id)
    ]


def _to_epoch_millis(iso_timestamp: str) -> int:
    return round(1000 * datetime.fromisoformat(iso_timestamp).timestamp())


def _build_progress_row(
    progress: dict[str, Any], branch_started_at: str
) -> dict[str, Any]:
    input_rows = progress["numInputRows"]
    duration_ms = progress["durationMs"]["triggerExecution"]
    state_operators = progress["stateOperators"]
    input_rate = float(progress.get("inputRowsPerSecond") or 0)
    row = {
        "batch_id": progress["batchId"],
        "started_at": progress["timestamp"],
        "input_rows": input_rows,
        "input_rows_per_second": input_rate if math.isfinite(input_rate) else 0.0,
        "processed_rows_per_second": 1000 * input_rows / max(duration_ms, 1),
        "batch_duration_ms": duration_ms,
        "state_rows": sum(op["numRowsTotal"] for op in state_operators),
        "state_bytes": sum(op["memoryUsedBytes"] for op in state_operators),
        "rows_dropped_late": sum(
            op["numRowsDroppedByWatermark"] for op in state_operators
        ),
        "watermark": progress.get("eventTime", {}).get("watermark"),
    }
    arrivals = progress.get("observedMetrics", {}).get(_ARRIVALS_OBSERVATION)
    if input_rows and arrivals and arrivals["first"] is not None:
        batch_end_ms = _to_epoch_millis(progress["timestamp"]) + duration_ms
        row["min_latency_ms"] = batch_end_ms - arrivals["last"]
        row["max_latency_ms"] = batch_end_ms - arrivals["first"]
        row["max_wait_ms"] = batch_end_ms - max(
            arrivals["first"], _to_epoch_millis(branch_started_at)
        )
        # Spark reports no input rate for a query's first batch; derive it from broker timestamps.
        if not row["input_rows_per_second"]:
            span_ms = max(arrivals["last"] - arrivals["first"], 1)
            row["input_rows_per_second"] = 1000 * input_rows / span_ms
    return row
