"""Test that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fabpulse.operators import distributions
from fabpulse.plans import sql
from fabpulse.plans.devices import active_device_counts, measure_quantiles
from fabpulse.plans.topics import ingest_latency_quantiles
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(query).fetchall()}


def assert_quantiles(rows, values_by_group, probabilities):
    assert sorted(map(repr, values_by_group)) == sorted(repr(row[:2]) for row in rows)
    for row in rows:
        values, count, estimates = (
            sorted(values_by_group[row[:2]]),
            row[2],
            list(row[3:]),
        )
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def assert_close_counts(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(estimate >= 1 for estimate, _ in pairs)
    assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_measure_quantiles(spark, data_dir):
    query = f"""
        WITH {sql.READINGS_CTE}
        SELECT device_id, name, list(value)
        FROM (UNPIVOT clean_readings ON temperature_c, vibration_g)
        WHERE device_id IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    rows = collect_sorted_rows(measure_quantiles(spark, data_dir))
    assert_quantiles(rows, query_exact_values(data_dir, query), [0.05, 0.5, 0.95, 0.99])


def test_latency_quantiles(spark, data_dir):
    query = f"""
        WITH {sql.TOPIC_EVENTS_CTE}
        SELECT site, {sql.time_bucket("1 hour", "broker_ts")},
            list(floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000)::BIGINT)
        FROM events WHERE event_ts IS NOT NULL GROUP BY ALL"""
    rows = collect_sorted_rows(ingest_latency_quantiles(spark, data_dir))
    assert_quantiles(rows, query_exact_values(data_dir, query), [0.5, 0.95, 0.99])


def test_quantiles_of_large_group_merged_across_partitions(spark):
    n_rows = 500_009
    df = spark.range(n_rows, numPartitions=40).select(
        F.lit("a").alias("a"),
        F.lit("b").alias("b"),
        (F.col("id") * 7919 % n_rows).alias("value"),
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    rows = collect_sorted_rows(
        distributions.quantiles(df, ["a", "b"], "value", probabilities, "n")
    )
    assert_quantiles(rows, {("a", "b"): range(n_rows)}, probabilities.values())


def test_active_device_counts(spark, data_dir):
    query = f"""
        WITH {sql.READINGS_CTE}, placed AS (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest(
                [{sql.time_bucket("1 hour", "event_ts")}, {sql.time_bucket("1 day", "event_ts")}, NULL]
            ) AS period_start
            FROM readings WHERE NOT {sql.HAS_MISSING_KEY}
        )
        SELECT site, grain, period_start, [count(*), count(DISTINCT device_id)]
        FROM placed GROUP BY ALL"""
    exact = query_exact_values(data_dir, query)
    rows = collect_sorted_rows(active_device_counts(spark, data_dir))
    assert len(rows) == len(exact)
    assert {row[:3]: row[3] for row in rows} == {
        key: n for key, (n, _) in exact.items()
    }
    assert_close_counts([(row[4], exact[row[:3]][1]) for row in rows])


def test_device_counts_at_high_cardinality(spark):
    readings = spark.range(480_000).select(
        F.lit("fab1").alias("site"),
        (F.col("id") % 100_000).cast("string").alias("device_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 10_000) * 3600).alias("event_ts"),
    )
    rows = collect_sorted_rows(
        distributions.active_devices(readings), "grain", "est_devices"
    )
    assert len(rows) == 48 + 2 + 1
    assert_close_counts(
        [(n, 10_000 if grain == "hour" else 100_000) for grain, n in rows]
    )
