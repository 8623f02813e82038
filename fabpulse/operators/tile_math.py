"""Per-task computations on a pair of device tiles. ``peers`` builds and pairs the tiles.

The input has one row per meeting (a group of co-occurring devices): its ``window``, a ``same_tile``
flag, and lists ``a`` and ``b`` with the ``device_id`` and ``value`` of each side's devices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def compute_pairwise_moments(meetings: pa.Table) -> pa.Table:
    """Compute mergeable statistics over the shared meetings of each co-occurring device pair.

    Returns the count ``n``, the sum of cross ``products`` of deviations from the means, and each
    side's ``mean``, sum of squared deviations (``squares``), ``min`` and ``max``.
    """
    ids_a, a, ids_b, b = _build_tile_matrices(meetings)
    shared_counts = _build_presence_mask(a) @ _build_presence_mask(b).T
    pairs = _deduplicate_pairs(shared_counts > 0, meetings)
    tables = []
    for device_index in np.flatnonzero(pairs.any(axis=1)):
        peer_indices = np.flatnonzero(pairs[device_index])
        is_present = ~np.isnan(a[device_index])
        values_b = b[np.ix_(peer_indices, is_present)]
        values_a = np.broadcast_to(a[device_index, is_present], values_b.shape)
        overlap = ~np.isnan(values_b)
        (centered_a, stats_a), (centered_b, stats_b) = _center_rows(
            values_a, overlap
        ), _center_rows(values_b, overlap)
        moments = {
            "a": pa.repeat(ids_a[device_index], len(peer_indices)),
            "b": ids_b.take(peer_indices),
            "n": overlap.sum(axis=1),
            "products": (centered_a * centered_b).sum(axis=1),
            "of_a": stats_a,
            "of_b": stats_b,
        }
        tables.append(pa.table(moments))
    return pa.concat_tables(tables).combine_chunks()


def meeting_counts(meetings: pa.Table) -> pa.Table:
    """Return one row with both sides' device IDs and a flattened matrix of shared window counts."""
    ids_a, a, ids_b, b = _build_tile_matrices(meetings)
    shared_counts = _count_shared_windows(
        _build_presence_mask(a), _build_presence_mask(b), meetings["window"].to_numpy()
    )
    counts = _deduplicate_pairs(shared_counts.astype(np.int32), meetings).ravel()
    list_columns = {"a": ids_a, "b": ids_b, "counts": counts}
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in list_columns.items()
    }
    return pa.table(
        {"tile_a": meetings["tile_a"][:1], "tile_b": meetings["tile_b"][:1], **row}
    )


def summarize_edges(period_counts: pa.Table, min_windows: int) -> pa.Table:
    """Summarize one tile pair's device graph from the output of ``meeting_counts``.

    Returns each linked device's degree (``n_links``) and the smallest device ID in its connected
    component (``root``).
    """
    device_ids = pa.chunked_array(
        [pc.list_flatten(period_counts[side]).unique() for side in "ab"]
    ).unique()
    shared_counts = np.zeros((len(device_ids), len(device_ids)), np.int64)
    for a, b, counts in zip(
        period_counts["a"], period_counts["b"], period_counts["counts"]
    ):
        rows, columns = (
            pc.index_in(side.values, device_ids).to_numpy() for side in (a, b)
        )
        shared_counts[np.ix_(rows, columns)] += counts.values.to_numpy().reshape(
            len(rows), -1
        )
    adjacency = shared_counts >= min_windows
    order = np.argsort(device_ids.to_numpy(zero_copy_only=False))
    device_ids, adjacency = (
        device_ids.take(order),
        (adjacency | adjacency.T)[np.ix_(order, order)],
    )

    root = np.arange(len(device_ids))
    while (
        min_root := np.where(adjacency, root, root[:, None]).min(axis=1)
    ).sum() < root.sum():
        root = min_root[min_root]
    summary = {
        "device_id": device_ids,
        "root": device_ids.take(root),
        "n_links": adjacency.sum(axis=1),
    }
    return pa.table(summary).filter(adjacency.any(axis=1))


def _is_same_tile(meetings: pa.Table) -> bool:
    return meetings["same_tile"][0].as_py()


def _build_tile_matrices(
    meetings: pa.Table,
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    a = _build_device_matrix(meetings["a"])
    return *a, *(a if _is_same_tile(meetings) else _build_device_matrix(meetings["b"]))


def _build_device_matrix(side: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a side's sorted device IDs and device-by-meeting value matrix (NaN where absent)."""
    lists = side.combine_chunks()
    entries = lists.flatten()
    device_ids = entries.field("device_id").unique().sort()
    values = np.full((len(device_ids), len(lists)), np.nan)
    rows = pc.index_in(entries.field("device_id"), device_ids)
    values[rows, lists.value_parent_indices()] = entries.field("value")
    return device_ids, values


def _build_presence_mask(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)).astype(np.float32)


def _deduplicate_pairs(pairs: np.ndarray, meetings: pa.Table) -> np.ndarray:
    return np.triu(pairs, 1) if _is_same_tile(meetings) else pairs


def _count_shared_windows(
    a: np.ndarray, b: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Count the windows each device pair shares. A window shared on several lines counts once."""
    shared_counts = a @ b.T
    window_ids, n_meetings = np.unique(windows, return_counts=True)
    for window_id in window_ids[n_meetings > 1]:
        in_window = windows == window_id
        shared_counts -= np.maximum(a[:, in_window] @ b[:, in_window].T - 1, 0)
    return shared_counts


def _center_rows(
    series: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each row's mean-centered values and statistics, using only values in ``mask``."""
    mean = series.mean(axis=1, where=mask)
    deviations = np.where(mask, series - mean[:, None], 0)
    statistics = {
        "mean": mean,
        "squares": np.square(deviations).sum(axis=1),
        "min": series.min(axis=1, where=mask, initial=np.inf),
        "max": series.max(axis=1, where=mask, initial=-np.inf),
    }
    return deviations, pa.record_batch(statistics).to_struct_array()
