"""Test block-partitioned series operators against plain Python reference implementations."""

import itertools
import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div
from fabpulse.operators import (
    anomalies,
    device_history,
    lookup,
    ordered,
    sequences,
    series,
)
from fabpulse.operators.lookup import LookupTable
from fabpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from fabpulse.session import session_settings
from tests.builders import INF, NAN, at, make_event, make_events_df, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

POINT_SCHEMA = schema(device_id=STRING, window_start=TIMESTAMP, temperature_c=DOUBLE)
parametrize_block_size = pytest.mark.parametrize("block_size", [1, 7, 10_000])


@pytest.fixture(scope="module")
def steps():
    """Return sorted (position, value) pairs per key, with varied runs and gaps wider than a block."""
    rng = Random(0)

    def generate_series(length, weights):
        positions = sorted(rng.sample(range(-99, 99), length))
        return [
            (position, rng.choices([0, 1, 2], weights)[0]) for position in positions
        ]

    return {
        "long": generate_series(150, [20, 1, 1]),
        "short": generate_series(30, [1, 1, 1]),
        "one": generate_series(1, [1, 0, 0]),
    }


def make_blocked_series_args(spark, points_by_key, block_size):
    rows = [(key, *point) for key in points_by_key for point in points_by_key[key]]
    df = make_df(spark, rows, schema(key=STRING, position=LONG, value=LONG))
    return df, ["key"], "position", floor_div(F.col("position"), block_size)


@parametrize_block_size
def test_neighbours(spark, steps, block_size):
    result_df = ordered.with_neighbours(
        *make_blocked_series_args(spark, steps, block_size), ["position"]
    )
    expected = []
    for key, rows in steps.items():
        positions = [None, *(position for position, _ in rows), None]
        expected += [
            (key, *triple) for triple in zip(positions, positions[1:], positions[2:])
        ]
    assert_rows_equal(
        result_df.select("key", "previous.position", "position", "next.position"),
        expected,
    )


def test_neighbours_match_with_and_without_blocks(spark, steps):
    *series_args, block = make_blocked_series_args(spark, steps, 7)
    assert_rows_equal(
        *(
            ordered.with_neighbours(*series_args, block_col, ["position"])
            for block_col in (None, block)
        )
    )


@parametrize_block_size
def test_running_totals(spark, steps, block_size):
    result_df = ordered.with_running_totals(
        *make_blocked_series_args(spark, steps, block_size), ["value"]
    )
    expected = []
    for key, rows in steps.items():
        totals = list(itertools.accumulate(value for _, value in rows))
        expected += [
            (key, *row, running_total, totals[-1])
            for row, running_total in zip(rows, totals)
        ]
    assert_rows_equal(result_df, expected)


@parametrize_block_size
@pytest.mark.parametrize("min_length", [1, 3])
def test_value_runs(spark, steps, block_size, min_length):
    result_df = ordered.value_runs(
        *make_blocked_series_args(spark, steps, block_size), "value", min_length
    )
    expected = []
    for key, rows in steps.items():
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], run[0][0], run[-1][0], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
            if len(run) >= min_length
        ]
    assert_rows_equal(result_df, expected)


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts_df = make_df(
        spark, [("flood", 1_000_001), ("single", 1)], schema(key=STRING, n=LONG)
    )
    repeated_df = ordered.repeat_rows(counts_df, "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(
        repeated_df.groupBy("key").agg(F.count("*"), F.count_distinct("task") > 1)
    ) == [
        ("flood", 1_000_001, spark.sparkContext.defaultParallelism > 1),
        ("single", 1, False),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_broadcast_join(spark, monkeypatch, how):
    events_df = make_events_df(
        spark,
        [make_event(device, n) for n, device in enumerate(["a"] * 50 + ["b", None])],
    )
    lookup_table = LookupTable.of(
        make_df(spark, [("a", 1), ("c", 2)], schema(device_id=STRING, model=LONG))
    )
    expected_df = events_df.join(lookup_table.rows, "device_id", how)
    assert_rows_equal(lookup_table.join(events_df, ["device_id"], how), expected_df)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(lookup_table.join(events_df, ["device_id"], how), expected_df)


@pytest.mark.parametrize("weight", [0.2, 0.99, 0.001])
def test_smoothing_of_long_dense_sparse_and_constant_series(spark, weight):
    rng = Random(1)
    points_by_device = {
        "dense": [(0.5 * n, rng.gauss(70, 9)) for n in range(12_000)],
        "sparse": [(30_000.0 * n, rng.gauss(70, 9)) for n in range(300)],
        "spike": [(30.0 * n, 1e30 if n == 3 else 70.0) for n in range(900)],
        "constant": [(3000.0 * n, 77.7) for n in range(50)],
    }
    expected = []
    for device, points in points_by_device.items():
        ewma = points[0][1]
        for seconds, value in points:
            ewma = weight * value + (1 - weight) * ewma
            expected.append((device, at(seconds), value, ewma))
    smoothed = collect_sorted_rows(
        series.with_exponential_smoothing(
            make_df(spark, [row[:3] for row in expected], POINT_SCHEMA), weight
        )
    )
    assert_rows_equal(smoothed, expected)
    assert {row[3] for row in smoothed if row[0] == "constant"} == {77.7}


def test_change_point_ties_resolve_to_earliest(spark):
    bump = [70.1] * 11 + [75.3] * 11 + [70.1] * 11
    temperatures = {"flat": [70.1] * 25, "bump": bump, "few": [1.0] * 19}
    points = [
        (device, at(3000 * n), v)
        for device in temperatures
        for n, v in enumerate(temperatures[device])
    ]
    assert_rows_equal(
        series.detect_change_points(make_df(spark, points, POINT_SCHEMA)),
        [("flat", 25, at(30_000), 70.1, 70.1), ("bump", 33, at(33_000), 70.1, 72.7)],
    )


def test_rolling_outliers_across_blocks_and_tasks_with_duplicates_and_ties(
    spark, monkeypatch
):
    rng = Random(3)
    readings = [
        (device, seconds, rng.gauss(70, rng.choices([1, 15], [9, 1])[0]))
        for device in ("a", "b", "")
        for seconds in rng.choices(range(0, 1800, 5), k=200)
    ]
    readings += rng.choices(readings, k=200)
    expected = []
    for device, window_end, value in readings:
        window_values = [
            v
            for d, seconds, v in readings
            if d == device and window_end - 300 <= seconds < window_end
        ]
        if len(window_values) >= 10:
            mean = statistics.mean(window_values)
            if abs(z_score := (value - mean) / statistics.stdev(window_values)) > 3:
                expected.append(
                    (device, at(window_end), value, len(window_values), mean, z_score)
                )
    assert len(expected) > len(set(expected)) > 10
    monkeypatch.setattr(ordered, "SORTED_ROWS_PER_TASK", 50)
    assert_rows_equal(
        anomalies.rolling_outliers(
            make_events_df(spark, [make_event(*r) for r in readings])
        ),
        expected,
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_rolling_means_are_exact_regardless_of_input_order(spark, n_partitions):
    rng = Random(4)
    history_by_device = {
        str(n): [round(rng.gauss(70, 2), 2) for _ in range(40)] for n in range(50)
    }
    rows = [
        make_event(device, seconds, value)
        for device, history in history_by_device.items()
        for seconds, value in enumerate(
            history + [round(rng.gauss(120, 2), 2) for _ in range(40)]
        )
    ]
    outliers_df = anomalies.rolling_outliers(
        make_events_df(spark, rows).repartition(n_partitions)
    )
    means = collect_sorted_rows(
        outliers_df.filter(F.col("n_past") == 40), "device_id", "past_mean"
    )
    assert dict(means) == {
        device: statistics.mean(history)
        for device, history in history_by_device.items()
    }


def test_status_durations_across_blocks_with_duplicates_and_null_keys(spark):
    # HOT has the later first timestamp in its block, but the block starts and ends with OK.
    readings = [(0, 70.0), (10, 90.0), (10, 90.0), (10, None), (290, 70.0), (310, 70.0)]
    rows = [
        make_event(device, *reading) for device in ("a", None) for reading in readings
    ]
    rows += [make_event("timeless", None)] * 2
    durations = [(at(0).date(), "OK", 30.0, 2), (at(0).date(), "HOT", 60.0, 1)]
    expected = [(device, *row) for device in ("a", None) for row in durations]
    assert_rows_equal(
        device_history.status_durations(make_events_df(spark, rows)),
        [*expected, ("timeless", None, "OK", 0.0, 1)],
    )


def test_stuck_run_deduplicates_timestamps_by_max_finite_value(spark):
    values = (69.0, 70.0, 70.0, None, NAN, INF)
    rows = [
        make_event(d, 100 * n, value)
        for d in ("a", None)
        for n in range(10)
        for value in values
    ]
    rows += [
        make_event("a", None),
        make_event("a", 150, NAN),
        make_event("a", 1000),
        make_event("a", 1000, 71.0),
    ]
    rows += [make_event("nine", n) for n in range(9)] * 2
    rows += [make_event("zero", n, (0.0, -0.0)[n % 2]) for n in range(10)]
    assert_rows_equal(
        device_history.stuck_temperatures(make_events_df(spark, rows)),
        [("a", at(0), at(900), 70.0, 10), ("zero", at(0), at(9), 0.0, 10)],
    )


def test_sigma_clipping_stops_after_five_iterations_and_keeps_boundary_values(spark):
    values = {
        "endless": [0.0] * 30 + [140 / 10**n for n in range(7)],
        "settles": [70.0] * 30 + [140.0],
        "on the limit": [70.1] * 17 + [69.1, 71.1],
    }
    retained_by_device = {
        "endless": [0.0] * 30 + [140e-5, 140e-6],
        "settles": [70.0] * 30,
    }
    events_df = make_events_df(
        spark, [make_event(device, 0, v) for device in values for v in values[device]]
    )
    assert_rows_equal(
        anomalies.sigma_clipped_baselines(events_df),
        [
            (
                device,
                len(values[device]),
                len(retained),
                statistics.mean(retained),
                statistics.stdev(retained),
            )
            for device, retained in (values | retained_by_device).items()
        ],
    )


def test_notifications_apply_greedy_cooldown_across_arrow_batches(spark):
    rng = Random(2)
    alerts = [
        (device, at(seconds), rng.randint(1, 3))
        for device, n in [("", 3), ("busy", 2000), ("calm", 40)]
        for seconds in sorted(rng.sample(range(0, 30_000, 10), n))
    ]
    expected = []
    for device, event_ts, count in alerts:
        if (
            expected
            and expected[-1][0] == device
            and event_ts < expected[-1][1] + timedelta(minutes=5)
        ):
            expected[-1][2] += count
        else:
            expected.append([device, event_ts, count])
    counts_df = make_df(
        spark, alerts, schema(device_id=STRING, event_ts=TIMESTAMP, n_alerts=LONG)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = sequences.with_notification_times(counts_df, timedelta(minutes=5))
        assert_rows_equal(
            result_df.groupBy("device_id", "notified_at").sum("n_alerts"), expected
        )
