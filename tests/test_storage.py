"""Tests for table writes: only the targeted data changes, and interrupted writes lose no rows."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from fabpulse.plans.curated import curated_compaction
from fabpulse.schemas import CURATED_SCHEMA, KPI_SCHEMA
from fabpulse.storage import partitioned
from fabpulse.storage.curated import CuratedTable, write_rollup_tiers
from fabpulse.storage.files import FileSystemClient, OwnedFolder
from fabpulse.storage.partitioned import PartitionedTable
from fabpulse.storage.workspace import make_unique_path, get_shared_root
from fabpulse.streaming.appends import CuratedKpiSink
from fabpulse.streaming.branch import Branch, run
from tests.builders import (
    NAN,
    FolderTopicProducer,
    list_data_files,
    make_event,
    make_events_df,
    make_kpi,
    make_kpis_df,
    make_payload,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

HOUR = 3600


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


@pytest.fixture
def table(spark, folder):
    return CuratedTable(spark, str(folder))


def list_hour_partition_files(folder, hour):
    return {path for path in list_data_files(folder) if f"hour={hour}" in path}


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(
    spark, table, folder
):
    untouched_rows = [make_kpi("a", -5 * HOUR), make_kpi("a", -5 * HOUR)]
    table.append(
        make_kpis_df(spark, [*untouched_rows, make_kpi("a", 0), make_kpi("gone", 60)])
    )
    files_before = list_hour_partition_files(folder, "07")
    history = [
        make_event("a", 1, 60.0),
        make_event("a", 2, 62.0),
        make_event(None, HOUR),
    ]
    for _ in range(2):
        table.backfill(
            make_events_df(
                spark, [*history, make_event("a", -5 * HOUR, temperature=999.0)]
            )
        )
        assert_rows_equal(
            table.read(),
            [*untouched_rows, make_kpi("a", 0, 61.0, n_events=2), make_kpi(None, HOUR)],
        )
    assert files_before and list_hour_partition_files(folder, "07") == files_before


def test_upsert_matches_on_device_and_window(spark, table, folder):
    existing_rows = [
        make_kpi(None, 0),
        make_kpi(None, 0, 1.0),
        make_kpi("a", 30),
        make_kpi("a", 30),
        make_kpi("a", HOUR),
    ]
    table.append(make_kpis_df(spark, existing_rows))
    files_before = list_hour_partition_files(folder, "13")
    updated = make_kpi(None, 0, 5.0)
    inserted = make_kpi("a", 0, 6.0)
    changes_df = make_kpis_df(spark, [updated, inserted]).select(*KPI_SCHEMA.names)
    unchanged_rows = [(*row, "kept") for row in existing_rows[2:]]

    assert_rows_equal(
        table.upsert(changes_df),
        [*unchanged_rows, (*updated, "updated"), (*inserted, "inserted")],
    )
    second_upsert_df = table.upsert(changes_df.filter("device_id = 'a'"))
    assert_rows_equal(
        second_upsert_df, [*unchanged_rows, (*updated, "kept"), (*inserted, "updated")]
    )
    assert list_hour_partition_files(folder, "13") == files_before


def write_small_files(spark, table):
    """Write three small files to each of two hourly partitions and return the distinct rows."""
    duplicated_rows = [make_kpi(None, 0, None, NAN), make_kpi("a", HOUR)]
    unique_rows = [make_kpi("a", 0, float(n)) for n in range(3)]
    for row in unique_rows:
        table.append(make_kpis_df(spark, [*duplicated_rows, row]))
    return duplicated_rows + unique_rows


def test_compaction_in_place(spark, table, folder):
    distinct_rows = write_small_files(spark, table)
    stats_before_df = table.compact()
    assert collect_sorted_rows(stats_before_df, "hour", "n_files", "n_rows") == [
        ("12", 3, 6),
        ("13", 3, 3),
    ]
    assert collect_sorted_rows(table.hours(), "hour", "n_files", "n_rows") == [
        ("12", 1, 4),
        ("13", 1, 1),
    ]
    table.compact()
    assert_rows_equal(table.read(), distinct_rows)
    assert not list((folder / "_staged").iterdir())


def test_compaction_splits_large_partition_without_increasing_file_count(spark, table):
    for batch_index in range(5):
        table.append(
            make_kpis_df(spark, [make_kpi(f"d{batch_index}-{n}") for n in range(40)])
        )
    table.compact(rows_per_file=10)
    [(n_files, n_rows)] = collect_sorted_rows(table.hours(), "n_files", "n_rows")
    assert 1 < n_files <= 5 and n_rows == 200


def test_compacting_one_date_leaves_other_dates_unchanged(spark, table):
    table.append(make_kpis_df(spark, [make_kpi("a", 0), make_kpi("a", 24 * HOUR)] * 2))
    table.compact(date="2025-08-18")
    assert collect_sorted_rows(table.hours(), "date", "n_rows") == [
        ("2025-08-17", 2),
        ("2025-08-18", 1),
    ]


@contextmanager
def dying_at_rename(monkeypatch, number):
    """Fail the rename at index ``number`` after moving one file, as can happen on an object store."""
    original_move = FileSystemClient.move
    rename_counter = itertools.count()

    def move_or_fail(fs, source, target):
        if Path(target).exists() or next(rename_counter) < number:
            return original_move(fs, source, target)
        source_file = next(Path(source).rglob("*.parquet"))
        target_file = Path(target, source_file.relative_to(source))
        target_file.parent.mkdir(parents=True)
        source_file.rename(target_file)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(FileSystemClient, "move", move_or_fail)
        yield


@pytest.mark.parametrize("fatal", range(4))
def test_compaction_failure_during_partition_swap_loses_no_rows(
    spark, folder, monkeypatch, fatal
):
    table = CuratedTable(spark, str(folder))
    distinct_rows = write_small_files(spark, table)
    with dying_at_rename(monkeypatch, fatal):
        table.compact(rows_per_file=1)
    assert_rows_equal(CuratedTable(spark, str(folder)).read(), distinct_rows)
    table.append(make_kpis_df(spark, []))
    assert_rows_equal(table.read(), distinct_rows)


def test_merge_interrupted_in_new_date_partition_is_applied_exactly_once(
    spark, folder, monkeypatch
):
    table = PartitionedTable(spark, str(folder), CURATED_SCHEMA)
    table.merge("first", make_kpis_df(spark, [make_kpi("a")]), DataFrame.unionByName)
    new_rows = [make_kpi("b", hours * HOUR) for hours in (0, 24, 25)]
    with dying_at_rename(monkeypatch, 1):
        table.merge("second", make_kpis_df(spark, new_rows), DataFrame.unionByName)
    reopened_table = PartitionedTable(spark, str(folder), CURATED_SCHEMA)
    assert_rows_equal(reopened_table.read(), [make_kpi("a"), *new_rows])
    assert not reopened_table.merge(
        "second", make_kpis_df(spark, new_rows), DataFrame.unionByName
    )
    assert_rows_equal(reopened_table.read(), [make_kpi("a"), *new_rows])


def test_replaced_files_are_retained_unless_created_by_same_writer(spark, folder):
    def merge(table, change_id):
        table.merge(
            change_id, make_kpis_df(spark, [make_kpi(change_id)]), DataFrame.unionByName
        )

    def collect_replaced_rows():
        replaced_df = spark.read.parquet(
            f"{folder}/_replaced", recursiveFileLookup=True
        )
        return collect_sorted_rows(replaced_df, "device_id")

    first_writer, second_writer = (
        PartitionedTable(spark, str(folder), CURATED_SCHEMA) for _ in range(2)
    )
    merge(first_writer, "a")
    merge(first_writer, "b")
    assert not (folder / "_replaced").exists()
    for change_id in "bcd":
        merge(second_writer, change_id)
    assert collect_replaced_rows() == [("a",), ("b",)]
    merge(first_writer, "e")
    assert len(collect_replaced_rows()) == 6
    assert collect_sorted_rows(second_writer.read(), "device_id") == [
        (device,) for device in "abcde"
    ]


def test_streaming_sink_output_can_only_be_compacted_into_another_table(
    spark, table, tmp_path
):
    producer = FolderTopicProducer(spark, tmp_path)
    landing_path = str(tmp_path / "landing")
    producer.send(*(make_payload(f"d{n}") for n in range(30)), make_payload("z", 60))
    run(
        Branch(
            CuratedKpiSink(spark, landing_path),
            producer.topic,
            str(tmp_path / "checkpoint"),
        )
    )
    streaming_table = CuratedTable(spark, landing_path)
    with pytest.raises(ValueError, match="streaming file sink"):
        streaming_table.compact()
    assert streaming_table.compact(into=table).first().n_files > 1
    assert collect_sorted_rows(table.hours(), "n_files", "n_rows") == [(1, 30)]


def test_streaming_table_read_includes_corrections_and_new_windows(spark, tmp_path):
    producer = FolderTopicProducer(spark, tmp_path)
    landing_path = str(tmp_path / "landing")
    branch = Branch(
        CuratedKpiSink(spark, landing_path),
        producer.topic,
        str(tmp_path / "checkpoint"),
    )
    producer.send(
        make_payload("a", -HOUR),
        make_payload("b", -HOUR),
        make_payload("gone", 0),
        make_payload("a", 60),
    )
    run(branch)
    streaming_table = CuratedTable(spark, landing_path)
    streaming_table.backfill(make_events_df(spark, [make_event("a", 1, 61.0)]))
    streaming_table.upsert(
        make_kpis_df(spark, [make_kpi("a", -HOUR, 62.0)]).select(*KPI_SCHEMA.names)
    )
    producer.send(make_payload("a", HOUR), make_payload("z", 2 * HOUR))
    run(branch)
    corrected_rows = [
        make_kpi("a", -HOUR, 62.0),
        make_kpi("b", -HOUR),
        make_kpi("a", 0, 61.0),
    ]
    assert_rows_equal(
        streaming_table.read(),
        [*corrected_rows, make_kpi("a", 60), make_kpi("a", HOUR)],
    )
    assert streaming_table.newest_hour() == ("2025-08-17", "13")


def test_compaction_job_merges_files_in_place(spark, sample_dir):
    report_df = curated_compaction(spark, sample_dir)
    [compacted_file, *_] = (path for path in report_df.inputFiles() if "/hour=" in path)
    table_root = Path(compacted_file.removeprefix("file:")).parents[2]
    assert len(list_data_files(table_root)) == report_df.count()
    stats_before_df = spark.read.parquet(
        *(path for path in report_df.inputFiles() if "/hour=" not in path)
    )
    assert (
        sum(n_files for (n_files,) in collect_sorted_rows(stats_before_df, "n_files"))
        > 1.5 * report_df.count()
    )


@pytest.mark.parametrize("max_named", [1000, 1])
def test_reads_only_affected_partitions(spark, folder, monkeypatch, max_named):
    monkeypatch.setattr(partitioned, "MAX_NAMED_PARTITIONS", max_named)
    table = PartitionedTable(spark, str(folder), CURATED_SCHEMA)
    changes_df = make_kpis_df(spark, [make_kpi("x", HOUR), make_kpi("x", 9 * HOUR)])
    assert table.read_partitions_of(changes_df).isEmpty()
    table.append(make_kpis_df(spark, [make_kpi("a", 0), make_kpi("b", HOUR)]))
    assert_rows_equal(table.read_partitions_of(changes_df), [make_kpi("b", HOUR)])


def test_rollup_tiers_are_partitioned_by_date_and_preserve_earlier_dates(spark, folder):
    write_rollup_tiers(
        make_kpis_df(
            spark, [make_kpi("a", 0, 60.0, n_events=3), make_kpi("a", 300, 80.0)]
        ),
        str(folder),
    )
    write_rollup_tiers(
        make_kpis_df(spark, [make_kpi("a", 24 * HOUR, NAN)]), str(folder)
    )
    daily_df = spark.read.parquet(str(folder / "day"))
    assert collect_sorted_rows(daily_df, "n_events", "avg_temperature_c") == [
        (1, None),
        (4, 65.0),
    ]
    assert {path.rpartition("/")[0] for path in list_data_files(folder)} == {
        f"{grain}/date=2025-08-{day}"
        for grain in ("5min", "hour", "day")
        for day in (17, 18)
    }


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(FileSystemClient(spark), str(tmp_path))


def test_working_directories_are_under_cluster_checkpoint_directory():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert make_unique_path(session, "step").startswith("hdfs:///shared/fabpulse/step-")
    assert make_unique_path(session, "step") != make_unique_path(session, "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_cluster_session({}))
