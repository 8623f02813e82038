"""Scalability tests: partition and column pruning, single-pass plans, and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fabpulse.operators import anomalies, device_history, lookup, ordered
from fabpulse.operators.events import filter_valid_events
from fabpulse.operators.kpis import latest_windows
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.positions import with_capped_batches
from fabpulse.plans.catalog import discover_jobs
from fabpulse.session import session_settings
from fabpulse.sources import tables
from fabpulse.sources.replay import Replay
from fabpulse.storage.curated import CuratedTable
from tests.builders import make_kpi, make_kpis_df
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)

# Spark would otherwise coalesce these tests' small shuffles into one task, or use broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}
HISTORY_TRANSFORMS = [
    device_history.status_durations,
    device_history.stuck_temperatures,
]


def max_task_row_fraction(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def flood(spark):
    """Return a skewed DataFrame in which half of the rows belong to one device."""
    row_id = F.col("id")
    device = F.when(row_id % 2 == 0, 0).otherwise(row_id % 1000)
    return spark.range(60_000, numPartitions=32).withColumn("device", device)


def generate_readings(spark, count):
    """Generate synthetic readings 1 ms apart, assigned round-robin to 1,000 devices."""
    row_id = F.col("id")
    return spark.range(count).select(
        (row_id % 1000).cast("string").alias("device_id"),
        F.timestamp_millis(row_id).alias("event_ts"),
        (70.0 + row_id % 7).alias("temperature_c"),
    )


def steady_readings(spark, count):
    """Generate synthetic readings every 10 seconds for 20 devices, one with a stuck sensor."""
    row_id = F.col("id")
    faulty_temperature = F.when(row_id % 997 == 0, 120.0).when(row_id % 20 == 1, 80.0)
    return spark.range(count, numPartitions=4).select(
        (row_id % 20).cast("string").alias("device_id"),
        F.timestamp_millis(500 * row_id).alias("event_ts"),
        faulty_temperature.otherwise(80.0 + row_id % 7).alias("temperature_c"),
        F.lit(0.1).alias("vibration_g"),
    )


def flooded_readings(spark, count):
    """Generate `count` steady readings plus `count // 2` duplicates of a single reading."""
    hot_key = {"device_id": F.lit("0"), "event_ts": F.timestamp_millis(F.lit(1))}
    duplicates_df = steady_readings(spark, count // 2).withColumns(
        hot_key | {"temperature_c": F.lit(80.0)}
    )
    return steady_readings(spark, count).union(duplicates_df)


def test_report_reads_only_latest_hour_partition(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path)).append(
        make_kpis_df(spark, [make_kpi("a", 0), make_kpi("b", 3600)])
    )
    for path in tmp_path.glob("*/hour=12/*.parquet"):
        # Corrupt this partition so the test fails unless it is pruned.
        path.write_bytes(b"not parquet")
    (tmp_path / "date=2025-08-18/hour=00").mkdir(parents=True)
    report_df = latest_windows(table.read(), table.newest_hour())
    assert collect_sorted_rows(report_df, "device_id") == [("b",)]
    assert "TakeOrderedAndProject" in get_physical_plan(report_df)


def test_report_job_reads_only_latest_hour_partition(spark, tmp_path):
    kpis_df = make_kpis_df(spark, [make_kpi("a", 0), make_kpi("b", 3600)]).toDF(
        *tables.STORED_KPI_SCHEMA.names
    )
    kpis_df.write.partitionBy("kpi_date", "kpi_hour").parquet(
        f"{tmp_path}/curated_kpis.parquet"
    )
    for path in tmp_path.glob("*/*/kpi_hour=12/*.parquet"):
        # Corrupt this partition so the test fails unless it is pruned.
        path.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        discover_jobs()["latest_kpi_report"].run(spark, str(tmp_path)), "device_id"
    ) == [("b",)]


@pytest.mark.parametrize(
    ("name", "n_starts"),
    [
        ("late_event_kpi_stream", 2),
        ("dq_batch_retry", 2),
        ("kpi_upsert_stream", 1),
        ("device_latest_state_stream", 1),
        ("throttled_catch_up", 1),
    ],
)
def test_multi_batch_jobs_start_at_most_two_queries(
    spark, odd_dir, monkeypatch, name, n_starts
):
    start_calls = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda self: start_calls.append(self) or original_start(self),
    )
    discover_jobs()[name].run(spark, odd_dir)
    assert len(start_calls) == n_starts


def test_capped_batches_scan_payloads_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        with_capped_batches(tables.read_messages(spark, sample_dir), 5000), "formatted"
    )
    assert (
        len(re.findall("ReadSchema: .*msg_value", plan)) == 1
        and "hashpartitioning" not in plan
    )


def test_offset_gaps_are_computed_from_ranges_instead_of_messages(spark, sample_dir):
    gaps_df = discover_jobs()["offset_gaps"].run(spark, sample_dir)
    messages_df = tables.read_messages(spark, sample_dir)
    assert (
        spark.read.parquet(*gaps_df.inputFiles()).count()
        < gaps_df.count() + messages_df.count() / 100
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        discover_jobs()["windowed_kpis"].run(spark, sample_dir), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(event_ts\).*LessThan\(temperature_c,150", plan
    )
    assert not re.search("ReadSchema: .*(status|site|line)", plan)


@pytest.mark.parametrize("name", ["offset_gaps", "consumer_lag", "heavy_message_keys"])
def test_topic_reports_prune_payload_column(spark, sample_dir, name):
    assert "msg_value" not in get_physical_plan(
        discover_jobs()[name].run(spark, sample_dir), "formatted"
    )


def test_filter_does_not_reparse_payload(spark, sample_dir):
    plan = get_physical_plan(
        filter_valid_events(tables.read_topic_events(spark, sample_dir), "device_id")
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("device_clock_skew", 1),
        ("temperature_distribution_drift", 2),
        ("smoothed_temperature", 1),
        ("time_in_status", 1),
        ("line_incidents", 1),
        ("line_mean_correlation", 1),
        ("alert_kpi_context", 2),
    ],
)
def test_branching_plan_scans_each_table_once(spark, sample_dir, name, n_tables):
    result_df = discover_jobs()[name].run(spark, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == n_tables


def test_running_totals_distribute_skewed_key_across_tasks(spark, flood):
    with session_settings(spark, LARGE_SCALE_CONF):
        block = F.floor(F.col("id") / 500)
        totals_df = ordered.with_running_totals(flood, ["device"], "id", block, ["id"])
        assert max_task_row_fraction(totals_df) < 0.1


@pytest.mark.parametrize("count", [5_000_000, 50_000_000])
def test_rolling_outliers_partition_count_scales_with_input_size(spark, count):
    plan = get_physical_plan(
        anomalies.rolling_outliers(generate_readings(spark, count))
    )
    [(n_partitions, shuffle_origin)] = re.findall(
        r"Exchange hashpartitioning\(.*block#.*, (\d+)\), (\w+)", plan
    )
    assert count / int(n_partitions) <= 250_000
    assert (
        shuffle_origin == "REPARTITION_BY_NUM"
    ), "adaptive execution may merge the tasks again"


@pytest.mark.parametrize("readings", [steady_readings, flooded_readings])
def test_rolling_outliers_shuffle_readings_once_and_preaggregate_duplicates(
    spark, readings
):
    assert (
        60_000
        < max(count_shuffled_rows(anomalies.rolling_outliers(readings(spark, 60_000))))
        < 75_000
    )


@pytest.mark.parametrize("readings", [steady_readings, flooded_readings])
@pytest.mark.parametrize("history", HISTORY_TRANSFORMS)
def test_history_transforms_shuffle_readings_once_and_preaggregate_duplicates(
    spark, history, readings
):
    assert 60_000 < max(count_shuffled_rows(history(readings(spark, 60_000)))) < 75_000


def test_status_totals_are_shuffled_once_even_with_one_reading_per_block(spark):
    readings_df = steady_readings(spark, 600_000).filter(
        F.unix_seconds("event_ts") % 300 < 10
    )
    assert (
        40_000
        < max(count_shuffled_rows(device_history.status_durations(readings_df)))
        < 45_000
    )


@pytest.mark.parametrize("history", HISTORY_TRANSFORMS)
def test_history_partition_count_scales_with_input_size(spark, history):
    plan = get_physical_plan(history(steady_readings(spark, 10_000_000)))
    [n_partitions] = set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
    )
    assert 10_000_000 / int(n_partitions) <= 125_000


def test_rolling_sort_distributes_skewed_device_hour_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SORTED_ROWS_PER_TASK", 4000)
    readings_df = spark.range(60_000).select(
        F.lit("a").alias("device_id"),
        F.timestamp_millis(60 * F.col("id")).alias("event_ts"),
        F.lit(70.0).alias("temperature_c"),
    )
    assert (
        max_task_row_fraction(
            anomalies._replicate_to_next_block(readings_df, ordered.READING_BLOCK)
        )
        < 0.3
    )


def test_key_is_skewed_only_if_it_has_an_oversized_block(spark, flood):
    for block_size, expected in [(60_000, [(0,)]), (6000, [])]:
        block = F.floor(F.col("id") / block_size)
        n_rows, is_skewed = ordered.count_and_detect_skew(flood, ["device"], block)
        assert n_rows == 60_000
        assert (
            collect_sorted_rows(flood.filter(is_skewed).select("device").distinct())
            == expected
        )


def test_large_lookup_join_distributes_skewed_key_across_tasks(
    spark, flood, monkeypatch
):
    lookup_table = LookupTable.of(spark.range(1000).toDF("device"))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 999)
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup_table.join(flood, ["device"])
        assert (
            "Broadcast" not in get_physical_plan(joined_df)
            and max_task_row_fraction(joined_df) < 0.1
        )


@pytest.mark.parametrize(
    "name",
    ["alert_stream_resume", "baseline_deviation_stream", "consumer_lag", "offset_gaps"],
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            discover_jobs()[name].run(spark, odd_dir),
            discover_jobs()[name].sql,
            odd_dir,
        )


def test_single_file_replay_batch_is_read_by_multiple_tasks(spark, data_root, tmp_path):
    messages_df = (
        tables.get_event_topic(spark, f"{data_root}/sf0.1").read().limit(60_000)
    )
    replay = Replay(spark, str(tmp_path)).enqueue(
        messages_df.withColumn("batch", F.lit(0))
    )
    row_fractions = []
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        replay.deliver(
            lambda _: row_fractions.append(max_task_row_fraction(replay.topic.read()))
        )
    assert len(replay.topic.read().inputFiles()) == 1 and max(row_fractions) < 0.3
