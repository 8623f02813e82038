"""Tests for environment-based settings and the Kafka connector options derived from them."""

import json

import pytest

from fabpulse.config import EARLIEST, Limits, Settings
from fabpulse.schemas import MESSAGE_SCHEMA, OFFSET_SCHEMA
from fabpulse.session import session_defaults, session_settings
from fabpulse.sources.kafka_topic import KafkaTopic, kafka_rows_to_messages
from fabpulse.streaming.app import alert_topic, event_topic
from tests.builders import NOON, make_df
from tests.comparing import assert_rows_equal


def test_defaults():
    settings = Settings.from_env(
        {"S3_BUCKET_ROOT": "s3a://plant/", "MAX_OFFSETS_PER_TRIGGER": ""}
    )
    assert (settings.window, settings.watermark) == ("30 seconds", "30 seconds")
    assert (settings.trigger, settings.starting_offsets) == ("10 seconds", "latest")
    assert settings.max_offsets_per_trigger is None and not settings.debug_sinks
    assert settings.curated == "s3a://plant/curated"
    assert settings.checkpoint("alerts") == "s3a://plant/_chk/alerts"


def test_env_vars_and_overrides():
    environ = {
        "CURATED_PATH": "/kpis",
        "CHECKPOINT_ROOT": "/checkpoints",
        "MAX_OFFSETS_PER_TRIGGER": "1000",
        "WINDOW": "1 minute",
        "TRIGGER": "1 hour",
        "DEBUG_SINKS": "1",
        "HOT_LIMIT_C": "90",
        "KAFKA_OPTIONS": '{"kafka.security.protocol": "SSL"}',
    }
    settings = Settings.from_env(environ, trigger="5 seconds")
    assert (settings.curated, settings.checkpoint("dq")) == ("/kpis", "/checkpoints/dq")
    assert (settings.window, settings.trigger) == ("1 minute", "5 seconds")
    assert settings.max_offsets_per_trigger == 1000 and settings.debug_sinks
    assert settings.limits == Limits(hot_c=90)
    assert settings.kafka_options == {"kafka.security.protocol": "SSL"}


@pytest.mark.parametrize(
    ("environ", "complaint"),
    [
        ({"STARTING_OFFSETS": "newest"}, "starting_offsets"),
        ({"MAX_OFFSETS_PER_TRIGGER": "many"}, "MAX_OFFSETS_PER_TRIGGER"),
        ({"MAX_OFFSETS_PER_TRIGGER": "0"}, "at least 1"),
        ({"KAFKA_OPTIONS": "[]"}, "KAFKA_OPTIONS"),
        ({}, "S3_BUCKET_ROOT"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(environ, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_env(environ).output("curated")


def test_kafka_options_are_derived_from_settings(spark):
    ssl_options = {"kafka.security.protocol": "SSL"}
    settings = Settings(
        bootstrap_servers="b:1", max_offsets_per_trigger=500, kafka_options=ssl_options
    )
    connection_options = {"kafka.bootstrap.servers": "b:1", **ssl_options}
    read_options = connection_options | {
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }
    assert event_topic(spark, settings).stream_options(
        settings.starting_offsets
    ) == read_options | {
        "subscribe": "sensor_events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    alerts = alert_topic(spark, settings)
    assert alerts.read_options() == read_options | {
        "subscribe": "sensor_alerts",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    assert alerts.write_options() == connection_options | {"topic": "sensor_alerts"}
    assert "maxOffsetsPerTrigger" not in event_topic(spark, Settings()).stream_options(
        EARLIEST
    )


def test_kafka_partitions_without_offsets_start_from_earliest(spark):
    offsets_df = make_df(spark, [(0, 2**33), (2, 7), (9, 1)], OFFSET_SCHEMA)
    options = KafkaTopic(spark, "broker:1", "t", partitions=3).stream_options(
        offsets_df
    )
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": 2**33, "1": -2, "2": 7}
    }
    with pytest.raises(ValueError, match="partitions"):
        KafkaTopic(spark, "broker:1", "t").stream_options(offsets_df)


def test_kafka_rows_are_converted_to_message_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "t", 3, 17, NOON, 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int",
    )
    assert kafka_rows_to_messages(kafka_df).schema == MESSAGE_SCHEMA
    assert_rows_equal(kafka_rows_to_messages(kafka_df), [(b"k", b"v", 3, 17, NOON)])


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "fabpulse.test": "on"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "on"]
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_session_defaults_do_not_override_explicit_settings(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1k",
    }
    with session_defaults(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "1k"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
