"""Default Spark SQL configs for streaming queries, applied unless already set on the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fabpulse.storage.files import FileSystemClient
from fabpulse.storage.workspace import is_local

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State can outgrow the heap, so use RocksDB, which spills to disk, and upload only the changelog.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# With an isolated class loader, a restarted query would recompile all of its generated code.
_LOCAL_MODE_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# On a mounted file system Hadoop already writes checksums, and Spark's default checkpoint file
# manager would spawn several subprocesses for every file it renames.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_query_defaults(spark: SparkSession, checkpoint_location: str) -> dict[str, str]:
    """Return default configs based on local or cluster mode and the checkpoint file system."""
    checkpoint_conf = (
        _MOUNTED_CHECKPOINT_CONF
        if FileSystemClient(spark).is_mounted(checkpoint_location)
        else {}
    )
    if not is_local(spark):
        return checkpoint_conf | _CLUSTER_CONF
    # State partitions are never coalesced, so the default 200 would all write in every micro-batch.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return checkpoint_conf | _LOCAL_MODE_CONF | shuffle_conf
