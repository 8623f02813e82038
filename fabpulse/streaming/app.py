"""The telemetry application: turns one event topic into alerts, KPIs and data quality outputs.

Each branch has its own checkpoint, so it can lag or be reset without affecting the others. By
default each also reads and parses the topic independently, which minimizes alert latency. With a
``history_path``, an extra branch parses the topic once into a Parquet table that the others read.
This cuts parsing and broker traffic to a third, at the cost of one more batch of latency.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabpulse.config import EARLIEST, Settings
from fabpulse.functions.rules import INVALID_TEMP, MISSING_KEY
from fabpulse.sources.folder_topic import FolderTopic
from fabpulse.sources.kafka_topic import KafkaTopic
from fabpulse.sources.replay import Throttle
from fabpulse.sources.topic import Source, Topic
from fabpulse.storage.files import FileSystemClient
from fabpulse.streaming.alerts import AlertPublisher
from fabpulse.streaming.appends import CuratedKpiSink, EventHistory
from fabpulse.streaming.branch import Branch, Consumer, batch_by_batch, run
from fabpulse.streaming.console import EventPrinter, KpiPrinter
from fabpulse.streaming.quality import QualityGate
from fabpulse.streaming.run_log import RunLog

# Branches grouped into stages. Each stage reads the topic or an earlier stage's output.
Stages = list[list[Branch]]


def event_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the source topic for device events."""
    if settings.source_folder:
        return FolderTopic(
            spark, settings.source_folder, partitions=settings.folder_partitions
        )
    return KafkaTopic(
        spark,
        settings.bootstrap_servers,
        settings.source_topic,
        settings.max_offsets_per_trigger,
        options=settings.kafka_options,
    )


def alert_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the output topic for alerts."""
    if settings.alert_folder:
        return FolderTopic(spark, settings.alert_folder)
    return KafkaTopic(
        spark,
        settings.bootstrap_servers,
        settings.alert_topic,
        options=settings.kafka_options,
    )


class TelemetryApp:
    """Runs the branches. A new instance with the same settings resumes from their checkpoints."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self._spark = spark
        self._settings = settings
        self.source = event_topic(spark, settings)
        self.history = (
            EventHistory(spark, settings.history_path)
            if settings.history_path
            else None
        )
        self.alerts = alert_topic(spark, settings)
        self.curated = CuratedKpiSink(
            spark,
            settings.curated,
            settings.limits,
            window=settings.window,
            watermark=settings.watermark,
            trigger=settings.trigger,
            writers_per_hour=settings.writers_per_hour,
        )
        self.quality = QualityGate(
            spark, settings.output("dq"), settings.limits, settings.trigger
        )
        self.log = RunLog(spark, settings.run_log)

    def run(self, once: bool = False) -> None:
        """Consume the topic until a branch fails or is stopped; with ``once``, until caught up."""
        self._check_same_source()
        starting_offsets = self._settings.starting_offsets
        max_offsets = self._settings.max_offsets_per_trigger
        if max_offsets is not None and isinstance(self.source, FolderTopic):
            if not once:
                raise ValueError(
                    "a folder can be read under a cap only to its end, not followed"
                )
            throttle_path = self._settings.checkpoint("throttle")
            throttle = Throttle(
                self._spark, self.source, throttle_path, max_offsets, starting_offsets
            )
            stages = self._stages(throttle.topic, EARLIEST)
            with batch_by_batch(*stages, monitor=self.log) as consume:
                throttle.catch_up(consume)
        elif once:
            for stage in self._stages(self.source, starting_offsets):
                run(*stage, monitor=self.log)
        else:
            branches = [
                branch
                for stage in self._stages(self.source, starting_offsets)
                for branch in stage
            ]
            run(*branches, once=False, monitor=self.log)

    def output_counts(self) -> DataFrame:
        """Return each output's row count; for the quality summaries, the number of events covered."""
        quarantined_df = self.quality.quarantined()
        output_dfs = {
            "alerts": self.alerts.read().withColumn("rows", F.lit(1)),
            "curated": self.curated.read().withColumn("rows", F.lit(1)),
            "dq_summary": self.quality.summaries(),
        }
        for reason in (INVALID_TEMP, MISSING_KEY):
            reason_df = quarantined_df.filter(F.col("reason") == reason)
            output_dfs[reason] = reason_df.withColumn("rows", F.lit(1))
        count_dfs = [
            df.select(F.col("rows").alias(name)) for name, df in output_dfs.items()
        ]
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
            .agg(
                *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in output_dfs)
            )
            .unpivot([], list(output_dfs), "output", "n")
        )

    def _check_same_source(self) -> None:
        """Raise if ``history_path`` was toggled, since topic and history offsets are incompatible."""
        fs = FileSystemClient(self._spark)
        checkpoint = self._settings.checkpoint
        had_history = fs.exists(checkpoint("history"))
        if fs.exists(checkpoint("curated")) and had_history != (
            self.history is not None
        ):
            raise ValueError(
                "to turn history_path on or off, begin with a new checkpoint_root"
            )

    def _stages(self, topic: Topic, starting_offsets: str) -> Stages:
        settings = self._settings
        outputs = {
            "alerts": AlertPublisher(self.alerts, settings.limits),
            "curated": self.curated,
            "dq/summary": self.quality,
        }
        console_sinks = {}
        if settings.debug_sinks:
            # Console sinks get new checkpoints on every run, which also bounds the snapshot's state.
            debug_prefix = f"debug/{uuid.uuid4().hex}"
            console_sinks[f"{debug_prefix}/events"] = EventPrinter(settings.limits)
            console_sinks[f"{debug_prefix}/kpis"] = KpiPrinter(
                settings.limits, settings.window
            )
        if self.history is None:
            return [self._attach(outputs | console_sinks, topic, starting_offsets)]
        return [
            self._attach(
                {"history": self.history} | console_sinks, topic, starting_offsets
            ),
            self._attach(outputs, self.history, EARLIEST),
        ]

    def _attach(
        self, consumers: dict[str, Consumer], source: Source, starting_offsets: str
    ) -> list[Branch]:
        return [
            Branch(
                consumer,
                source,
                self._settings.checkpoint(checkpoint_name),
                starting_offsets,
            )
            for checkpoint_name, consumer in consumers.items()
        ]
