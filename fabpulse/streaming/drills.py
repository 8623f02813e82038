"""Fault injection to verify that batch retries are idempotent on the cluster's own storage."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fabpulse.sources.replay import Replay
from fabpulse.storage.batch_log import BatchId
from fabpulse.streaming.branch import Branch, batch_by_batch, run
from fabpulse.streaming.quality import QualityGate

_INJECTED_CRASH_MESSAGE = "planned crash between writing and committing a batch"


class _CrashingQualityGate(QualityGate):
    is_armed = False

    def write_batch(self, events: DataFrame, batch_id: BatchId) -> None:
        super().write_batch(events, batch_id)
        if self.is_armed:
            raise RuntimeError(_INJECTED_CRASH_MESSAGE)


def crash_and_recover(
    spark: SparkSession, replay: Replay, root: str, checkpoint: str
) -> QualityGate:
    """Run the quality branch over a replay, crash after the last batch's writes, and restart."""
    crashing_gate = _CrashingQualityGate(spark, root)
    recovery_gate = QualityGate(spark, root)

    def crash_on_last_batch(is_last: bool) -> None:
        crashing_gate.is_armed = is_last
        process_batch(is_last)

    try:
        with batch_by_batch(
            [Branch(crashing_gate, replay.topic, checkpoint)]
        ) as process_batch:
            replay.deliver(crash_on_last_batch)
    except StreamingQueryException as error:
        if _INJECTED_CRASH_MESSAGE not in str(error):
            raise
        run(Branch(recovery_gate, replay.topic, checkpoint))
    return recovery_gate
