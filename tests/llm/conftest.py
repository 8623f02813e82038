"""Fixtures for the text operator tests."""

import pytest

from fabpulse.llm.shards import SHARD_BYTES_SETTING
from fabpulse.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions for small tables, since every task starts a Python worker."""
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture
def small_shards(spark):
    """Lower the shard size so that even a few documents span many shards and buckets."""
    with session_settings(spark, {SHARD_BYTES_SETTING: "2000"}):
        yield
