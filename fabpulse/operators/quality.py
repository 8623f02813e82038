"""Data quality metrics for messages and events, and recovery of repairable records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fabpulse.config import DEFAULT_LIMITS, Limits
from fabpulse.functions import rules
from fabpulse.functions.numbers import finite_or_null
from fabpulse.functions.payload import event_time, is_plainly_valid
from fabpulse.functions.text import decode_utf8
from fabpulse.functions.times import (
    HOUR,
    KPI_WINDOW,
    LENIENT_TIME_PATTERN,
    hour_partition_columns,
    period_start,
    shift_time,
    utc_day,
)
from fabpulse.operators.events import filter_not_null, parse_messages
from fabpulse.schemas import (
    CURATED_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    MEASURE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    STRING,
    TIMESTAMP,
)


def build_summary_aggregates(limits: Limits = DEFAULT_LIMITS) -> list[Column]:
    """Build the quality summary aggregates for unfiltered events. All are 0 for empty input."""
    is_silently_dropped = ~rules.is_clean(limits) & ~rules.is_quarantined(limits)
    return [
        F.count("*").alias("rows"),
        F.count_if(rules.has_invalid_temperature(limits)).alias("out_of_range_temp"),
        F.count_if(rules.has_missing_key()).alias("missing_key"),
        F.count_if(is_silently_dropped).alias("dropped_unreported"),
    ]


def get_events_to_quarantine(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return invalid events, with one row per event and quarantine ``reason``."""
    reasons = [
        F.when(rule, reason) for reason, rule in rules.quarantine_rules(limits).items()
    ]
    invalid_events = events.filter(rules.is_quarantined(limits))
    return filter_not_null(
        invalid_events.withColumn("reason", F.explode(F.array(*reasons))), "reason"
    )


def count_hourly_outcomes(
    messages: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count messages by arrival hour, validation outcome and quarantine status."""
    return (
        parse_messages(messages, "broker_ts")
        .groupBy(
            period_start("broker_ts", HOUR).alias("hour_start"),
            rules.classify_event(limits).alias("fate"),
            rules.is_quarantined(limits).alias("quarantined"),
        )
        .agg(F.count("*").alias("n_messages"))
    )


def recover_missing_keys(messages: DataFrame) -> DataFrame:
    """Return events missing a device ID or timestamp, with both filled in where possible.

    The device ID falls back to the message key. The timestamp is reparsed with lenient formats,
    then falls back to the broker timestamp; ``time_source`` records which was used. An event is
    ``recovered`` if it ends up with a device ID and at least one measure.
    """
    candidates = messages.filter(~is_plainly_valid(F.col("msg_value").cast("string")))
    events = parse_messages(
        candidates, *MESSAGE_ID_COLUMNS, "msg_key", "broker_ts", "payload"
    )
    missing_key_events = events.filter(rules.has_missing_key())
    time_source = (
        F.when(F.col("event_ts").isNotNull(), "payload")
        .when(F.col("reparsed").isNotNull(), "reparsed")
        .otherwise("broker")
    )
    is_recovered = (
        F.col("device_id").isNotNull() & F.coalesce(*MEASURE_COLUMNS).isNotNull()
    )
    return (
        missing_key_events.withColumn(
            "reparsed", event_time(F.col("payload"), LENIENT_TIME_PATTERN)
        )
        .withColumn("time_source", time_source)
        .withColumn("event_ts", F.coalesce("event_ts", "reparsed", "broker_ts"))
        .withColumn("device_id", F.coalesce("device_id", decode_utf8("msg_key")))
        .select(
            *MESSAGE_ID_COLUMNS,
            *EVENT_SCHEMA.names,
            "time_source",
            is_recovered.alias("recovered"),
        )
    )


def compute_daily_profile(events: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and finite min/max per column and UTC day.

    Columns are unpivoted and grouped by value, which distributes each day across all tasks.
    """
    value_types = {"text": STRING, "time": TIMESTAMP, "number": DOUBLE}

    def to_value_struct(field: StructField) -> Column:
        values = (
            (F.col(field.name) if dtype == field.dataType else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in value_types.items()
        )
        return F.struct(F.lit(field.name).alias("column_name"), *values)

    is_null = F.col("text").isNull() & F.col("time").isNull() & F.col("number").isNull()
    return (
        events.select(
            utc_day("event_ts").alias("day"),
            F.inline(F.array(*map(to_value_struct, EVENT_SCHEMA))),
        )
        .groupBy("day", "column_name", *value_types)
        .count()
        .groupBy("day", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )


def find_conflicting_readings(events: DataFrame) -> DataFrame:
    """Find timestamps where a device has differing readings. Exact duplicates are not conflicts."""
    return (
        filter_not_null(events, "device_id", "event_ts")
        .groupBy(*EVENT_SCHEMA.names)
        .count()
        .groupBy("device_id", "event_ts")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min(finite_or_null("temperature_c")).alias("min_temperature_c"),
            F.max(finite_or_null("temperature_c")).alias("max_temperature_c"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def summarize_quarantine(quarantined: DataFrame) -> DataFrame:
    """Count distinct quarantined events per site and device, broken down by stored reason."""
    has_invalid_temp = F.col(rules.INVALID_TEMP)
    has_missing_key = F.col(rules.MISSING_KEY)
    distinct_events = quarantined.groupBy(*EVENT_SCHEMA.names).agg(
        F.count("*").alias("n_rows"),
        F.max("written_at").alias("last_written"),
        F.bool_or(F.col("reason") == rules.INVALID_TEMP).alias(rules.INVALID_TEMP),
        F.bool_or(F.col("reason") == rules.MISSING_KEY).alias(rules.MISSING_KEY),
    )
    return distinct_events.groupBy("site", "device_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_events"),
        F.count_if(has_invalid_temp).alias("n_invalid_temp"),
        F.count_if(has_missing_key).alias("n_missing_key"),
        F.count_if(has_invalid_temp & has_missing_key).alias("n_both"),
        F.max("last_written").alias("last_written"),
    )


def compute_hourly_fault_rates(quality_log: DataFrame) -> DataFrame:
    """Compute hourly fault counts and rates, using only the latest attempt of each batch."""
    count_columns = ["n_rows", "out_of_range_temp", "missing_key"]
    return (
        quality_log.fillna(0, count_columns)
        .groupBy("run_id", "epoch_id")
        .agg(F.max(F.struct("written_at", *count_columns)).alias("last"))
        .select("last.*")
        .groupBy(period_start("written_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_batches"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumn("out_of_range_rate", F.try_divide("out_of_range_temp", "n_rows"))
        .withColumn("missing_key_rate", F.try_divide("missing_key", "n_rows"))
    )


def reconcile_quarantine(quality_log: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compare logged fault counts with quarantined row counts per UTC day and reason.

    A positive ``surplus`` comes from retried writes. A negative one means that invalid events
    were logged but not stored.
    """
    reason_by_column = {
        "out_of_range_temp": rules.INVALID_TEMP,
        "missing_key": rules.MISSING_KEY,
    }
    logged = (
        compute_hourly_fault_rates(quality_log)
        .withColumnsRenamed(reason_by_column | {"hour_start": "written_at"})
        .unpivot("written_at", list(reason_by_column.values()), "reason", "logged")
    )
    stored = quarantined.select("written_at", "reason", F.lit(1).alias("stored"))
    n_logged = F.coalesce(F.sum("logged"), F.lit(0))
    n_stored = F.count("stored")
    return (
        logged.unionByName(stored, allowMissingColumns=True)
        .groupBy(utc_day("written_at").alias("day"), "reason")
        .agg(
            n_logged.alias("n_logged"),
            n_stored.alias("n_stored"),
            (n_stored - n_logged).alias("surplus"),
        )
    )


def find_kpi_partitions_to_repair(
    kpis: DataFrame, window: timedelta = KPI_WINDOW
) -> DataFrame:
    """Find the hourly KPI partitions that need repair, with the ``remedy`` for each.

    'compact' removes exact duplicates. 'backfill' is required for conflicting versions of a
    window, and for rows that are in the wrong partition or not aligned to window boundaries.
    """
    expected_partition = hour_partition_columns("window_start")
    is_correctly_placed = (
        (F.col("date") == expected_partition["date"])
        & (F.col("hour") == expected_partition["hour"])
        & (F.col("window_start") == period_start("window_start", window))
        & (F.col("window_end") == shift_time("window_start", window))
    )
    repair_action = F.when(F.col("n_conflicts") + F.col("n_misplaced") > 0, "backfill")
    return (
        kpis.groupBy(*CURATED_SCHEMA.names)
        .count()
        .groupBy("date", "hour", "device_id", "window_start")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.sum(F.when(is_correctly_placed, 0).otherwise(F.col("count"))).alias(
                "n_misplaced"
            ),
        )
        .groupBy("date", "hour")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_versions")).alias("n_copies"),
            F.count_if(F.col("n_versions") > 1).alias("n_conflicts"),
            F.sum("n_misplaced").alias("n_misplaced"),
        )
        .withColumn("remedy", repair_action.when(F.col("n_copies") > 0, "compact"))
        .filter(F.col("remedy").isNotNull())
    )
