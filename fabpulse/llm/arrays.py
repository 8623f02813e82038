"""Arrow and NumPy helpers for code that runs on executors.

Variable-length lists are stored as flat ``values`` and ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. A task's working arrays use about 20 times as much memory.
BATCH_BYTES = 8 * 2**20
# Per-row overhead added to the text size, so that batches of empty strings are bounded too.
ROW_BYTES = 128
_CODES_PER_CHUNK = 2**17

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcast so small keys use radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating null lists as empty."""
    lengths = numbers(pc.list_value_length(column).fill_null(0))
    return numbers(pc.list_flatten(column)), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_lists(
    lists: ArrowColumn, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code to the values in ``lists[code]``, in chunks to limit memory use."""
    lists = to_contiguous_array(lists)
    output_offsets = lengths_to_offsets(
        segment_sums(numbers(lists.value_lengths())[codes], offsets)
    )
    values = np.empty(output_offsets[-1], lists.type.value_type.to_pandas_dtype())
    write_pos = 0
    for start in range(0, len(codes), _CODES_PER_CHUNK):
        chunk = numbers(lists.take(codes[start : start + _CODES_PER_CHUNK]).flatten())
        values[write_pos : write_pos + len(chunk)] = chunk
        write_pos += len(chunk)
    return values, output_offsets


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS so that NumPy and the JVM can use it."""
    pa.default_memory_pool().release_unused()


def from_strings(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = to_contiguous_array(column.cast(pa.large_binary()))
    strings = strings.fill_null(b"") if strings.null_count else strings
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most their last row."""
    batch_ids = lengths_to_offsets(sizes + ROW_BYTES)[:-1] // limit
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)), len(sizes)]
    ):
        yield slice(start, end)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into tables with about ``limit`` bytes in ``column``.

    Rows are never split: a table ends with the row that reaches the limit.
    """
    buffered, remaining_bytes = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(
            numbers(pc.binary_length(batch[column]).fill_null(0)) + ROW_BYTES
        )
        start = 0
        while (end := np.searchsorted(offsets, offsets[start] + remaining_bytes)) < len(
            offsets
        ):
            yield pa.Table.from_batches([*buffered, batch[start:end]])
            buffered, remaining_bytes, start = [], limit, end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.Table.from_batches(buffered)
