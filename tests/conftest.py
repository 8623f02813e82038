"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables

# Compilation dominates these many small queries, so the optimizing JIT compiler does not pay off.
_SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would.

    The time zone has a 45-minute offset and observes DST, to expose results that depend on it.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return root


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Return the directory of realistic sample tables of roughly ten thousand rows."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
