"""Pack tokenized documents into training sequences using best-fit decreasing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, into full windows and a remainder. The pieces are hash-partitioned into
groups of bounded size, which are packed in parallel. Only piece lengths are shuffled; the token ids
stay in their shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabpulse.llm.arrays import (
    BATCH_BYTES,
    rebatch_by_size,
    numbers,
    concat_ranges,
    to_binary,
)
from fabpulse.llm.columns import text_or_empty
from fabpulse.llm.json_tokenizer import JsonTokenizer
from fabpulse.llm.pretokens import tokenize_by_chunks
from fabpulse.llm.shards import Shards, row_to_shard

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = "sequence_id long, offset long, sequence_length long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    group_pieces: int = 100_000,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack into sequences of ``capacity`` tokens.

    The tokenizer is a byte-level BPE in the ``tokenizers`` library's JSON format. Special token
    strings in the input are treated as plain text. Each task packs about ``group_pieces`` pieces
    at a time.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, its ``sequence_id``, its ``offset``
    in that sequence, and the ``sequence_length`` before padding. A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows are packed separately, and pieces of equal
    length are ordered by ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = JsonTokenizer.read(tokenizer_path)
    split_fn = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    pieces = Shards.derived(texts, split_fn, StructType.fromDDL(_PIECES_SCHEMA), "ids")

    num_groups = max(1, math.ceil(pieces.rows.count() / group_pieces))
    group_key = F.pmod(F.xxhash64("row"), F.lit(num_groups)).alias("group")
    placements = (
        pieces.rows.select(group_key, "row", "doc_id", "length")
        .groupBy("group")
        .applyInArrow(
            lambda rows: _assign_placements(rows, capacity, num_groups),
            f"row long, {_PLACEMENTS_SCHEMA}",
        )
    )
    routed_placements = placements.withColumn("recipient", row_to_shard("row"))
    return pieces.receive(
        routed_placements, _attach_placements, f"{_PIECES_SCHEMA}, {_PLACEMENTS_SCHEMA}"
    )


class WindowCapacityIndex:
    """Index of windows by remaining capacity, backed by a segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        # Each node stores the maximum remaining capacity of any open window in its range.
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._windows[remaining].append(window)
        if len(self._windows[remaining]) == 1:
            self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(window, remaining)`` for ``length``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        if not self._windows[remaining]:
            self._set(remaining, 0)
        return window, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield ``(window, offset)`` for each length, opening a new window only if no other fits."""
    index = WindowCapacityIndex(capacity)
    num_windows = 0
    for length in lengths:
        window, remaining = index.take_tightest(length) or (num_windows, capacity)
        num_windows += window == num_windows
        index.add(window, remaining - length)
        yield window, capacity - remaining


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    tokenizer: JsonTokenizer,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenize = tokenizer.load()
    for docs in rebatch_by_size(batches, limit=2 * BATCH_BYTES):
        token_ids, offsets = tokenize_by_chunks(docs["text"], tokenize)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<i4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        num_pieces = (doc_tokens + capacity - 1) // capacity
        doc_indices = np.repeat(np.arange(len(docs)), num_pieces)
        starts = concat_ranges(np.zeros_like(num_pieces), num_pieces) * capacity
        pieces = {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.minimum(doc_tokens[doc_indices] - starts, capacity),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary(
                token_ids,
                token_ids.itemsize
                * np.append(offsets[doc_indices] + starts, len(token_ids)),
            ),
        }
        yield from pa.table(pieces).to_batches()


def _assign_placements(pieces: pa.Table, capacity: int, num_groups: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("row", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    lengths = numbers(pieces["length"])
    windows, offsets = np.array(list(best_fit(lengths.tolist(), capacity))).T
    return pa.table(
        {
            "row": pieces["row"],
            "sequence_id": windows * num_groups + numbers(pieces["group"]),
            "offset": offsets,
            "sequence_length": np.bincount(windows, lengths).astype(np.int64)[windows],
        }
    )


def _attach_placements(pieces: pa.Table, places: pa.Table) -> pa.Table:
    pieces = pieces.drop_columns(["shard", "row"])
    places = places.sort_by("row").drop_columns(["recipient", "row"])
    return pa.table(
        pieces.columns + places.columns, pieces.column_names + places.column_names
    )
