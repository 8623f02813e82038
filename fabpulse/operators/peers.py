"""Find devices on the same line with correlated temperatures or co-occurring alerts.

Devices *co-occur* when they report from the same line in the same window. A self-join on those keys
would shuffle one row per device pair and window. Instead, each line's devices are hashed into
*tiles* of bounded size, and a task compares two tiles over one *period* as two small matrices. The
partial aggregates are merged across periods, so the cost is linear in the length of the history.
"""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabpulse.functions.numbers import floor_div
from fabpulse.functions.times import KPI_WINDOW, period_index
from fabpulse.operators import tile_math
from fabpulse.operators.components import connected_components
from fabpulse.operators.lookup import LookupTable
from fabpulse.operators.ordered import as_join_key
from fabpulse.schemas import DOUBLE, LONG, STRING, schema
from fabpulse.storage.workspace import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_math)

# Approximate maximum devices per tile, and the matrix size that determines the period length.
DEVICES_PER_TILE = 512
CELLS_PER_TILE = 2**23
# A series with a smaller range is treated as constant, so its correlation is undefined.
MIN_SPAN = 0.001

_SIDE = schema(mean=DOUBLE, squares=DOUBLE, min=DOUBLE, max=DOUBLE)
_MOMENTS = schema(a=STRING, b=STRING, n=LONG, products=DOUBLE, of_a=_SIDE, of_b=_SIDE)
_COUNTS = (
    "tile_a long, tile_b long, a array<string>, b array<string>, counts array<int>"
)
_LINE = ["site", "line"]
_MEETING = [*_LINE, "window"]
_TILES = ["tile_a", "tile_b"]


def compute_pairwise_correlations(
    events: DataFrame, window: timedelta = KPI_WINDOW, min_windows: int = 10
) -> DataFrame:
    """Compute each device pair's Pearson correlation of mean temperature over shared line windows."""

    def compute_moments(key: tuple[pa.Scalar, ...], tile_pairs: pa.Table) -> pa.Table:
        moments = tile_math.compute_pairwise_moments(tile_pairs)
        for name, value in zip(_LINE, key):
            moments = moments.append_column(name, pa.repeat(value, len(moments)))
        return moments

    n, pair_keys = F.col("n"), [*_LINE, "a", "b"]
    pair_window = Window.partitionBy(*pair_keys)

    def mean_offset(side: str) -> Column:
        """Return the period's mean minus the weighted mean over all periods."""
        mean = F.col(f"of_{side}.mean")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def centered_norm(side: str) -> Column:
        sum_squares = F.sum(
            F.col(f"of_{side}.squares") + n * F.col(f"shift_{side}") ** 2
        )
        value_range = F.max(f"of_{side}.max") - F.min(f"of_{side}.min")
        return F.when(value_range >= MIN_SPAN, F.sqrt(sum_squares))

    sum_products = F.sum(F.col("products") + n * F.col("shift_a") * F.col("shift_b"))
    raw_corr = F.col("ratio")
    return (
        _build_tile_pairs(
            _compute_window_means(events, window), [*_LINE, "device_id"], min_windows
        )
        .groupBy(*_LINE, *_TILES, "period")
        .applyInArrow(compute_moments, schema(_MOMENTS, site=STRING, line=STRING))
        .withColumns({"shift_a": mean_offset("a"), "shift_b": mean_offset("b")})
        .groupBy(*pair_keys)
        .agg(
            F.sum(n).alias("n_windows"),
            (sum_products / centered_norm("a") / centered_norm("b")).alias("ratio"),
        )
        .filter(F.col("n_windows") >= min_windows)
        .select(
            *_LINE,
            F.least("a", "b").alias("device_a"),
            F.greatest("a", "b").alias("device_b"),
            "n_windows",
            F.when(F.abs(raw_corr) > 1, F.signum(raw_corr))
            .otherwise(raw_corr)
            .alias("correlation"),
        )
    )


def compute_line_correlations(
    events: DataFrame, window: timedelta = KPI_WINDOW, min_windows: int = 10
) -> DataFrame:
    """Correlate each device's window means with the mean of the other devices on its line.

    This needs no pairwise comparison or tiling, so it scales to lines of any size.
    """
    device_mean = F.col("value")
    peer_mean = (F.col("total") - F.col("value")) / (F.col("n_devices") - 1)
    means = _compute_window_means(events, window)
    line_totals = means.groupBy(*_MEETING).agg(
        F.sum(device_mean).alias("total"), F.count("*").alias("n_devices")
    )
    both_vary = (
        F.least(
            F.max(device_mean) - F.min(device_mean), F.max(peer_mean) - F.min(peer_mean)
        )
        >= MIN_SPAN
    )
    corr = F.try_divide(
        F.covar_pop(device_mean, peer_mean),
        F.stddev_pop(device_mean) * F.stddev_pop(peer_mean),
    )
    return (
        means.join(line_totals.filter(F.col("n_devices") > 1), _MEETING)
        .groupBy(*_LINE, "device_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.avg(device_mean - peer_mean).alias("mean_excess_c"),
            F.when(both_vary, corr).alias("correlation"),
        )
        .filter(F.col("n_windows") >= min_windows)
    )


def find_alert_groups(
    alerts: DataFrame, window: timedelta = KPI_WINDOW, min_windows: int = 3
) -> DataFrame:
    """Find connected components of co-alerting devices, each identified by its minimum device ID.

    Two devices share an edge if both alerted on the same line in at least ``min_windows`` windows.
    """

    def summarize_tile_pair(period_counts: pa.Table) -> pa.Table:
        return tile_math.summarize_edges(period_counts, min_windows)

    device_windows = alerts.select(
        *_LINE, period_index("event_ts", window).alias("window"), "device_id"
    )
    edges = materialize(
        _build_tile_pairs(
            device_windows.distinct().withColumn("value", F.lit(1)),
            ["device_id"],
            min_windows,
        )
        .drop(*_LINE)
        .groupBy(*_TILES, "period")
        .applyInArrow(tile_math.meeting_counts, _COUNTS)
        .groupBy(*_TILES)
        .applyInArrow(
            summarize_tile_pair, schema(device_id=STRING, root=STRING, n_links=LONG)
        )
    )
    members = connected_components(edges.drop("n_links")).toDF("device_id", "group_id")
    group_sizes = LookupTable.of(
        members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return (
        group_sizes.join(members, ["group_id"])
        .join(
            edges.groupBy("device_id").agg(F.sum("n_links").alias("n_links")),
            "device_id",
        )
        .select("device_id", "group_id", "group_size", "n_links")
    )


def _compute_window_means(events: DataFrame, window: timedelta) -> DataFrame:
    """Compute the mean temperature per site, line, window and device, as ``value``."""
    return (
        events.withColumn("window", as_join_key(period_index("event_ts", window)))
        .groupBy(*_MEETING, "device_id")
        .agg(F.avg("temperature_c").alias("value"))
    )


def _build_tile_pairs(
    device_windows: DataFrame, device_keys: list[str], min_windows: int
) -> DataFrame:
    """Return one row per line, window and tile pair, with the tiles' devices in ``a`` and ``b``."""
    device_windows = materialize(device_windows)
    tiles = (
        LookupTable.of(_assign_tiles(device_windows, device_keys, min_windows))
        .join(device_windows, device_keys)
        .groupBy(*_MEETING, "tile")
        .agg(F.collect_list(F.struct("device_id", "value")))
    )
    return (
        tiles.toDF(*_MEETING, "tile_a", "a")
        .join(tiles.toDF(*_MEETING, "tile_b", "b"), _MEETING)
        .withColumn(
            "period", floor_div(F.col("window"), CELLS_PER_TILE // DEVICES_PER_TILE)
        )
        .withColumn("same_tile", F.col("tile_a") == F.col("tile_b"))
        .filter(
            (F.col("tile_a") < F.col("tile_b"))
            | (F.col("same_tile") & (F.size("a") > 1))
        )
    )


def _assign_tiles(
    device_windows: DataFrame, device_keys: list[str], min_windows: int
) -> DataFrame:
    """Assign each device with at least ``min_windows`` windows a ``tile`` on its most frequent line."""
    line_hash = F.xxhash64(*_LINE)
    n_tiles = F.count_distinct("device_id") / DEVICES_PER_TILE
    tile_counts = device_windows.groupBy(line_hash.alias("home")).agg(
        F.ceil(n_tiles).alias("n_tiles")
    )
    tile = F.xxhash64("home", F.pmod(F.xxhash64("device_id"), F.col("n_tiles")))
    return (
        device_windows.groupBy(*device_keys)
        .agg(
            F.count("*").alias("n_windows"),
            F.mode(line_hash, deterministic=True).alias("home"),
        )
        .filter(F.col("n_windows") >= min_windows)
        .join(tile_counts, "home")
        .select(*device_keys, tile.alias("tile"))
    )
