"""The data quality branch: summarizes each batch and quarantines invalid events by reason."""

from __future__ import annotations

import json
import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions.rules import quarantine_rules
from fabpulse.operators.quality import (
    get_events_to_quarantine,
    build_summary_aggregates,
)
from fabpulse.schemas import EVENT_SCHEMA, QUALITY_SUMMARY_SCHEMA
from fabpulse.storage.batch_log import BatchId, BatchLog
from fabpulse.storage.files import FileSystemClient, OwnedFolder
from fabpulse.streaming.branch import Consumer, for_each_batch

# How long to wait for observed metrics after a write before recomputing them.
OBSERVATION_WAIT_SECONDS = 60.0


class QualityGate(Consumer):
    """Consumes all events, unfiltered, and writes under ``root``:

    - ``streaming_summary``: one JSON line per batch;
    - ``quarantine/invalid_temp`` and ``quarantine/missing_key``: the invalid events, as Parquet.
    """

    name = "dq"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limits: Limits = DEFAULT_LIMITS,
        trigger: str = "10 seconds",
    ) -> None:
        self.interval = trigger
        self._files = FileSystemClient(spark)
        self._root = root
        self._limits = limits
        self._summaries = BatchLog(
            spark, f"{root}/streaming_summary", QUALITY_SUMMARY_SCHEMA, "json"
        )
        self._quarantines = {
            reason: BatchLog(spark, f"{root}/quarantine/{reason}", EVENT_SCHEMA)
            for reason in quarantine_rules(limits)
        }
        self.outputs = [
            log.path for log in (self._summaries, *self._quarantines.values())
        ]

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(events.select(*EVENT_SCHEMA.names), self.write_batch)

    def write_batch(self, events: DataFrame, batch_id: BatchId) -> None:
        """Write the quarantined events, then the summary, which marks the batch as complete.

        Both come from a single pass, so nothing is cached. The write tasks collect the metrics,
        and Spark accepts exactly one attempt per task, so retries do not inflate the counts.
        """
        observation = Observation()
        aggregates = build_summary_aggregates(self._limits)
        staging_dir = OwnedFolder(
            self._files, f"{self._root}/_staged/{uuid.uuid4().hex}"
        )
        invalid_events = get_events_to_quarantine(
            events.observe(observation, *aggregates), self._limits
        )
        invalid_events.write.parquet(
            staging_dir.path, mode="append", partitionBy="reason"
        )
        metrics = (
            _get_observed_metrics(observation)
            or events.agg(*aggregates).first().asDict()
        )
        summary = json.dumps(
            metrics | {"epoch_id": batch_id.number}, separators=(",", ":")
        )
        self._files.write_new(
            f"{staging_dir.path}/summary/summary.json", summary + "\n"
        )
        for reason, log in self._quarantines.items():
            log.adopt(f"{staging_dir.path}/reason={reason}", batch_id)
        self._summaries.adopt(f"{staging_dir.path}/summary", batch_id)
        staging_dir.remove()

    def summaries(self) -> DataFrame:
        """Return one summary row per batch, with ``run`` and ``batch`` columns."""
        return self._summaries.read()

    def totals(self) -> DataFrame:
        """Sum the counts from all batch summaries into a single row."""
        count_cols = [
            name for name in QUALITY_SUMMARY_SCHEMA.names if name != "epoch_id"
        ]
        return (
            self.summaries()
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .fillna(0)
        )

    def quarantined(self) -> DataFrame:
        """Return all quarantined events, with ``reason``, ``run`` and ``batch`` columns."""
        quarantine_dfs = [
            log.read().select(F.lit(reason).alias("reason"), "*")
            for reason, log in self._quarantines.items()
        ]
        return reduce(DataFrame.unionByName, quarantine_dfs)

    def audit(self) -> DataFrame:
        """Join each batch summary with its quarantined row counts, named ``<reason>_stored``."""
        count_exprs = {
            f"{reason}_stored": F.count_if(F.col("reason") == reason)
            for reason in self._quarantines
        }
        quarantine_counts = (
            self.quarantined()
            .groupBy("run", "batch")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        return (
            self.summaries()
            .join(quarantine_counts, ["run", "batch"], "left")
            .fillna(0, list(count_exprs))
        )


def _get_observed_metrics(observation: Observation) -> dict[str, int] | None:
    """Return the observed metrics, or None on timeout, as Spark may drop their listener event."""
    results = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_WAIT_SECONDS)
    return results[0] if results else None
