"""Tests for connected components, alert co-occurrence groups and pairwise device correlations."""

import statistics
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from fabpulse.functions.times import KPI_WINDOW
from fabpulse.operators import peers
from fabpulse.operators.components import connected_components
from fabpulse.schemas import LONG, schema
from tests.builders import make_event, make_events_df, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

parametrize_tile_sizes = pytest.mark.parametrize("tile_size", [3, 512])


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1500, leaf) for leaf in range(1400, 1600) if leaf != 1500]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)]
    result = connected_components(make_df(spark, edges, schema(a=LONG, b=LONG)))
    assert_rows_equal(
        result,
        [
            (node, min(group))
            for node, group in find_connected_components(edges).items()
        ],
    )


def make_cooccurring_events(devices, seconds, line):
    return [make_event(device, seconds, line=line) for device in devices]


def test_edge_requires_three_distinct_windows_on_a_shared_line(spark):
    alerts = (
        make_cooccurring_events("ab", 0, "L1")
        + make_cooccurring_events("ab", 30, "L1")
        + make_cooccurring_events("ab", 60, "L2")
    )
    alerts += (
        make_cooccurring_events("cd", 0, "L3")
        + make_cooccurring_events("cd", 29, "L4")
        + make_cooccurring_events("ccdd", 30, "L3")
    )
    groups = peers.find_alert_groups(make_events_df(spark, alerts))
    assert collect_sorted_rows(groups) == [("a", "a", 2, 1), ("b", "a", 2, 1)]


@parametrize_tile_sizes
def test_alert_groups_match_brute_force_when_devices_change_lines(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(peers, "DEVICES_PER_TILE", tile_size)
    monkeypatch.setattr(peers, "CELLS_PER_TILE", tile_size * (tile_size + 4))
    rng = Random(2)
    lines = {f"d{n}": [f"L{n % 3}"] * 4 + ["L0"] for n in range(70)}
    alert_windows = {
        device: {(rng.choice(lines[device]), rng.randrange(40)) for _ in range(9)}
        for device in lines
    }
    edges = [
        (a, b)
        for a, b in combinations(alert_windows, 2)
        if len({window for _, window in alert_windows[a] & alert_windows[b]}) >= 3
    ]
    groups = find_connected_components(edges)
    assert len({min(group) for group in groups.values()}) > 1
    alerts = [
        make_event(d, 30 * window, line=line)
        for d in alert_windows
        for line, window in alert_windows[d]
    ]
    assert_rows_equal(
        peers.find_alert_groups(make_events_df(spark, alerts)),
        [
            (d, min(group), len(group), sum(d in edge for edge in edges))
            for d, group in groups.items()
        ],
    )


def test_line_wide_incident_groups_thousands_of_devices_without_materializing_edges(
    spark,
):
    alerts = spark.range(15_000).select(
        F.format_string("d%04d", F.col("id") % 5000).alias("device_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 5000) * 30).alias("event_ts"),
        F.lit("fab1").alias("site"),
        F.lit("L1").alias("line"),
    )
    group_counts = (
        peers.find_alert_groups(alerts)
        .groupBy("group_id", "group_size", "n_links")
        .count()
    )
    assert collect_sorted_rows(group_counts) == [("d0000", 5000, 4999, 5000)]


def test_shuffle_size_scales_linearly_with_window_count(spark, monkeypatch):
    monkeypatch.setattr(peers, "DEVICES_PER_TILE", 5)
    monkeypatch.setattr(peers, "CELLS_PER_TILE", 50)

    def count_shuffled_values(n_windows):
        rows = [
            make_event(f"d{n}", 30 * window)
            for n in range(20)
            for window in range(n_windows)
        ]
        means = peers._compute_window_means(make_events_df(spark, rows), KPI_WINDOW)
        tile_pairs = peers._build_tile_pairs(means, ["device_id"], min_windows=1)
        return tile_pairs.agg(F.sum(F.size("a") + F.size("b"))).first()[0]

    assert count_shuffled_values(80) == 4 * count_shuffled_values(20)


@parametrize_tile_sizes
def test_pairwise_correlations_match_brute_force(spark, monkeypatch, tile_size):
    monkeypatch.setattr(peers, "DEVICES_PER_TILE", tile_size)
    monkeypatch.setattr(peers, "CELLS_PER_TILE", tile_size * (tile_size + 4))
    rng = Random(1)
    series = {
        f"d{n:02}": {
            w: rng.gauss(70, 2 if n else 1e-5) for w in rng.sample(range(24), 16)
        }
        for n in range(14)
    }
    expected = []
    for a, b in combinations(series, 2):
        if len(shared_windows := series[a].keys() & series[b].keys()) >= 10:
            aligned = (
                [series[device][window] for window in shared_windows]
                for device in (a, b)
            )
            coefficient = None if a == "d00" else statistics.correlation(*aligned)
            expected.append(("fab1", "L01", a, b, len(shared_windows), coefficient))
    assert 10 < len(expected) < 14 * 13 // 2
    rows = [
        make_event(d, 30 * window, mean)
        for d in series
        for window, mean in series[d].items()
    ]
    assert_rows_equal(
        peers.compute_pairwise_correlations(make_events_df(spark, rows)), expected
    )
