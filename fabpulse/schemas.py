"""Explicit schemas for topics and tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# A message's partition, offset and broker arrival time.
MESSAGE_METADATA_SCHEMA = schema(
    partition_id=LONG, msg_offset=LONG, broker_ts=TIMESTAMP
)
# A raw message from a Kafka or file-backed topic.
MESSAGE_SCHEMA = schema(
    schema(msg_key=BINARY, msg_value=BINARY), MESSAGE_METADATA_SCHEMA
)
MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")

# The JSON payload sent by a device. Some firmware sends event_ts instead of ts.
PAYLOAD_SCHEMA = schema(
    device_id=STRING,
    ts=STRING,
    event_ts=STRING,
    temperature_c=DOUBLE,
    vibration_g=DOUBLE,
    status=STRING,
    site=STRING,
    line=STRING,
)
TIME_FIELDS = ("ts", "event_ts")
MEASURE_COLUMNS = ("temperature_c", "vibration_g")

# A parsed message; also the schema of the stored reading history.
EVENT_SCHEMA = schema(
    device_id=STRING,
    event_ts=TIMESTAMP,
    temperature_c=DOUBLE,
    vibration_g=DOUBLE,
    status=STRING,
    site=STRING,
    line=STRING,
)

# One row per device and time window.
KPI_SCHEMA = schema(
    device_id=STRING,
    n_events=LONG,
    avg_temperature_c=DOUBLE,
    max_vibration_g=DOUBLE,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
)

# Partition columns of all time-partitioned tables: date=yyyy-MM-dd/hour=HH, in UTC.
HOUR_PARTITION_SCHEMA = schema(date=STRING, hour=STRING)
CURATED_SCHEMA = schema(KPI_SCHEMA, HOUR_PARTITION_SCHEMA)

# A consumer's position in a topic partition: the next offset to read.
OFFSET_SCHEMA = schema(partition_id=LONG, next_offset=LONG)
COMMITTED_OFFSET_SCHEMA = schema(schema(consumer=STRING, batch_id=LONG), OFFSET_SCHEMA)

# Per-batch data quality metrics. dropped_unreported counts events neither valid nor quarantined.
QUALITY_SUMMARY_SCHEMA = schema(
    rows=LONG,
    out_of_range_temp=LONG,
    missing_key=LONG,
    dropped_unreported=LONG,
    epoch_id=LONG,
)
