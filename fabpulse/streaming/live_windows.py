"""Consumers that emit KPI windows before they are finalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.operators.anomalies import Z_SCORE_THRESHOLD, score_windows
from fabpulse.operators.events import filter_valid_events
from fabpulse.operators.kpis import windowed_kpis, with_hour_partitions
from fabpulse.operators.lookup import LookupTable
from fabpulse.schemas import (
    CURATED_SCHEMA,
    DOUBLE,
    HOUR_PARTITION_SCHEMA,
    KPI_SCHEMA,
    schema,
)
from fabpulse.storage.batch_log import BatchId, SnapshotLog
from fabpulse.storage.partitioned import PartitionedTable
from fabpulse.storage.workspace import cached, create_empty_df
from fabpulse.streaming.branch import Consumer, for_each_batch

SCORED_WINDOW_SCHEMA = schema(KPI_SCHEMA, baseline_mean=DOUBLE, z_score=DOUBLE)
_WINDOW_KEYS = ["device_id", "window_start"]


class KpiSnapshot(Consumer):
    """Writes a snapshot of all device windows per batch, including open windows and late events.

    State is never evicted, so this is intended for bounded runs and debugging. For a table
    maintained by a long-running query, use ``MinuteKpiSink``.
    """

    name = "kpi_snapshot"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_LIMITS,
        window: str = "30 seconds",
    ) -> None:
        self.outputs = (path,)
        self._spark = spark
        self._snapshots = SnapshotLog(spark, path, CURATED_SCHEMA)
        self._limits = limits
        self._window = window

    def writer(self, events: DataFrame) -> DataStreamWriter:
        kpis = with_hour_partitions(
            windowed_kpis(
                filter_valid_events(events, limits=self._limits), self._window
            )
        )
        return for_each_batch(kpis, self._snapshots.write).outputMode("complete")

    def read(self) -> DataFrame:
        """Return the latest complete snapshot."""
        last_batch = self._snapshots.last_batch()
        return (
            self._snapshots.read_batch(last_batch)
            if last_batch
            else create_empty_df(self._spark, CURATED_SCHEMA)
        )


class BaselineAnomalyDetector(Consumer):
    """Flags open windows whose mean temperature deviates from the device's baseline.

    A window is rescored whenever a batch updates it. Once flagged, it stays in the table so that
    later events can also clear the flag. Only hourly partitions in which a flagged window changes
    are rewritten.
    """

    name = "baseline_deviations"
    interval = "10 seconds"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baselines: LookupTable,
        limits: Limits = DEFAULT_LIMITS,
        window: str = "30 seconds",
        watermark: str = "30 seconds",
    ) -> None:
        self.outputs = (path,)
        self._table = PartitionedTable(
            spark, path, schema(SCORED_WINDOW_SCHEMA, HOUR_PARTITION_SCHEMA)
        )
        self._baselines = baselines
        self._limits = limits
        self._window = window
        self._watermark = watermark

    def writer(self, events: DataFrame) -> DataStreamWriter:
        valid_events = filter_valid_events(
            events, "device_id", "temperature_c", limits=self._limits
        )
        scored_df = score_windows(
            windowed_kpis(valid_events, self._window, self._watermark), self._baselines
        )
        output_df = with_hour_partitions(scored_df).select(*self._table.columns.names)
        return for_each_batch(output_df, self._merge_batch).outputMode("update")

    def read(self) -> DataFrame:
        """Return the windows that are anomalous based on all events processed so far."""
        return (
            self._table.read()
            .filter(_is_anomalous())
            .select(*SCORED_WINDOW_SCHEMA.names)
        )

    def _merge_batch(self, scored_df: DataFrame, batch_id: BatchId) -> None:
        # Always materialize the batch; otherwise Spark does not commit the aggregation state.
        with cached(scored_df):
            scored_df.count()
            self._table.finish_interrupted()
            existing_df = self._table.read_partitions_of(scored_df)
            flagged_keys = existing_df.select(
                *_WINDOW_KEYS, F.lit(True).alias("was_unusual")
            )
            needs_upsert = _is_anomalous() | F.col("was_unusual")
            updates_df = scored_df.join(flagged_keys, _WINDOW_KEYS, "left").filter(
                needs_upsert
            )
            if not updates_df.isEmpty():
                self._table.merge(
                    str(batch_id), updates_df.drop("was_unusual"), _upsert_scores
                )


def _is_anomalous() -> Column:
    return F.abs("z_score") > Z_SCORE_THRESHOLD


def _upsert_scores(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return changed.unionByName(stored.join(changed, _WINDOW_KEYS, "anti"))
