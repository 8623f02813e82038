"""Substring deduplication using fixed-block anchors.

Every passage of ``window`` words contains one of its document's non-overlapping blocks of half that
length. This allows a three-step algorithm that never shuffles the text:

1. *Probe.* Index the blocks by hash and look up every block-length sliding window in that index.
   This shuffles about four bytes per word.
2. *Extend.* On both sides of a hit, extend the anchor to the full windows that contain it. Group
   the windows by their 128-bit hash and mark all but the earliest as duplicates. Occurrences are
   never compared pairwise, so the cost per copy is the same for two documents or a billion.
3. *Remove.* Merge overlapping duplicate windows into maximal spans and remove them from the text.

Each shard sends one lookup per distinct hash, regardless of how often the hash occurs in it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fabpulse.llm.arrays import (
    from_strings,
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
    to_binary,
    to_lists,
)
from fabpulse.llm.parcels import (
    PARCEL_SCHEMA,
    get_partition_id,
    hash_to_bucket,
    pack_parcels,
    unpack_parcels,
    unpack_responses,
)
from fabpulse.llm.shards import Shards, internal_column_names
from fabpulse.llm.words import Words, hash_spans, hash_words, word_spans

_PROBES_SCHEMA = pa.schema(
    {"tag": pa.uint32(), "is_block": pa.bool_(), "recurs": pa.bool_()}
)
_HITS_SCHEMA = pa.schema({"hit": pa.bool_()})
_WINDOWS_SCHEMA = pa.schema(
    {"high": pa.uint64(), "low": pa.uint64(), "doc_id": pa.int64(), "start": pa.int32()}
)
_DUPLICATES_SCHEMA = pa.schema({"start": pa.int32()})
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Duplicates are detected on the original text. Null IDs sort last, and ties keep input order.

    Returns every row with its deduplicated ``text``, plus ``n_words``, ``n_removed`` and the
    maximal ``removed`` spans, measured in words. These replace existing columns of the same names.
    Whitespace between retained words is preserved. Texts without duplicates, including null and
    empty texts, are unchanged.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = Shards.of(docs)
    texts = shards.select("doc_id", "text")
    params = {"window": window, "buckets": shards.bucket_count()}

    probes = texts.map(partial(_build_probes, **params), PARCEL_SCHEMA)
    hits = probes.groupBy("recipient").applyInArrow(_look_up_blocks, PARCEL_SCHEMA)
    windows = texts.receive(hits, partial(_extend_hits, **params), PARCEL_SCHEMA)
    duplicates = windows.groupBy("recipient").applyInArrow(
        _find_duplicate_windows, PARCEL_SCHEMA
    )

    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    original_names = dict(zip(internal_column_names(docs), docs.columns))
    retained_cols = [
        alias
        for alias, name in original_names.items()
        if name.lower() not in added_schema.names
    ]
    schema = StructType([*shards.rows.select(retained_cols).schema, *added_schema])
    deduplicated = shards.select(*retained_cols).receive(
        duplicates, partial(_remove_duplicate_spans, window=window), schema
    )
    return deduplicated.toDF(
        *(original_names[alias] for alias in retained_cols), *added_schema.names
    )


class _Anchors:
    """A shard's block-length sliding windows. Positions are word offsets within the shard."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        self.length = (window + 1) // 2
        self.words = Words.of(docs["text"])
        self.word_hashes = hash_words(self.words.vocabulary)[self.words.codes]
        self.starts = self.starts_of(self.length)
        hashes = hash_spans(self.word_hashes, self.starts, self.starts + self.length)
        self.distinct, self.codes = np.unique(hashes, return_inverse=True)

    def starts_of(self, length: int) -> np.ndarray:
        """Return the start of every window of ``length`` words that fits within one document."""
        return concat_ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - length + 1, 0)
        )

    def aligned(self) -> np.ndarray:
        """Return a mask of the windows that align with their document's non-overlapping blocks."""
        offsets = self.words.offsets
        return (
            self.starts - offsets[parent_indices(offsets)[self.starts]]
        ) % self.length == 0


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    return docs.sort_by("doc_id")


def _build_probes(docs: pa.Table, window: int, buckets: int) -> pa.Table:
    anchors = _Anchors(_sort_by_doc_id(docs), window)
    is_block = np.zeros(len(anchors.distinct), bool)
    is_block[anchors.codes[anchors.aligned()]] = True
    probes = [
        anchors.distinct.astype(np.uint32),
        is_block,
        np.bincount(anchors.codes) > 1,
    ]
    return pack_parcels(
        probes,
        _PROBES_SCHEMA,
        hash_to_bucket(anchors.distinct, buckets),
        get_partition_id(docs, "shard"),
    )


def _look_up_blocks(parcels: pa.Table) -> pa.Table:
    """Flag probes that match a block and occur at least twice.

    A false positive only costs an unnecessary extension.
    """
    probes, senders = unpack_parcels(parcels, _PROBES_SCHEMA)
    block_tags = pc.unique(probes["tag"].filter(probes["is_block"]))
    block_indices = numbers(
        pc.index_in(probes["tag"], block_tags).fill_null(len(block_tags))
    )
    occurrences = np.bincount(block_indices, 1 + numbers(probes["recurs"]))
    is_hit = (block_indices < len(block_tags)) & (occurrences > 1)[block_indices]
    return pack_parcels(
        [is_hit], _HITS_SCHEMA, senders, get_partition_id(parcels, "recipient")
    )


def _extend_hits(
    docs: pa.Table, answers: pa.Table, window: int, buckets: int
) -> pa.Table:
    docs, shard_id = _sort_by_doc_id(docs), get_partition_id(docs, "shard")
    anchors = _Anchors(docs, window)
    words = anchors.words
    hits = unpack_responses(
        answers, _HITS_SCHEMA, hash_to_bucket(anchors.distinct, buckets)
    )
    is_hit = np.zeros(len(words.codes), bool)
    is_hit[anchors.starts] = numbers(hits["hit"])[anchors.codes]

    starts = anchors.starts_of(window)
    cumulative_hits = lengths_to_offsets(is_hit)
    starts = starts[cumulative_hits[starts + anchors.length] > cumulative_hits[starts]]
    high = hash_spans(anchors.word_hashes, starts, starts + window)
    low = hash_spans(
        hash_words(words.vocabulary, seed=1)[words.codes], starts, starts + window
    )
    is_first = _is_first_occurrence(high, low)

    doc_ids = numbers(docs["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max))
    distinct_windows = [
        high[is_first],
        low[is_first],
        doc_ids[parent_indices(words.offsets)[starts[is_first]]],
        starts[is_first],
    ]
    requests = pack_parcels(
        distinct_windows,
        _WINDOWS_SCHEMA,
        hash_to_bucket(high[is_first], buckets),
        shard_id,
    )
    # Duplicates within the shard need no lookup, so route them via a per-shard negative recipient.
    local_duplicates = pack_parcels(
        [starts[~is_first]],
        _DUPLICATES_SCHEMA,
        np.zeros((~is_first).sum(), int),
        shard_id,
    )
    local_duplicates = local_duplicates.set_column(
        0, "recipient", pc.bit_wise_not(local_duplicates["sender"])
    )
    return pa.concat_tables([requests, local_duplicates])


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    bucket = get_partition_id(parcels, "recipient")
    if bucket < 0:
        return parcels.set_column(0, "recipient", parcels["sender"])
    windows, senders = unpack_parcels(parcels, _WINDOWS_SCHEMA)
    high, low, doc_id, start = map(numbers, windows.columns)
    is_duplicate = ~_is_first_occurrence(high, low, doc_id)
    return pack_parcels(
        [start[is_duplicate]], _DUPLICATES_SCHEMA, senders[is_duplicate], bucket
    )


def _is_first_occurrence(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag the first occurrence of each hash, ordered by ``sort_keys`` and then by position."""
    order = np.lexsort((*sort_keys, low, high))
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    return is_first


def _remove_duplicate_spans(docs: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    docs = _sort_by_doc_id(docs).drop_columns(["shard", "row"])
    data, byte_offsets = from_strings(docs["text"])
    word_starts, word_ends = word_spans(data, byte_offsets)
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    duplicate_starts = np.sort(
        numbers(unpack_parcels(answers, _DUPLICATES_SCHEMA)[0]["start"])
    ).astype(np.int64)
    doc_indices, starts, ends = _merge_overlapping_windows(
        duplicate_starts, window, word_offsets
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(word_offsets)))

    # Remove each span's trailing whitespace, and also its leading whitespace if it ends the text.
    at_start = starts == word_offsets[doc_indices]
    at_end = ends == word_offsets[doc_indices + 1]
    byte_starts = np.where(at_end, word_ends[starts - 1], word_starts[starts])
    byte_starts = np.where(at_start, byte_offsets[doc_indices], byte_starts)
    byte_ends = np.where(
        at_end, byte_offsets[doc_indices + 1], word_starts[np.where(at_end, 0, ends)]
    )
    boundaries = np.concatenate(
        ([0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    deduplicated = to_binary(
        data[keep_mask],
        byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).cast(pa.string())

    removed_spans = pa.StructArray.from_arrays(
        [starts - word_offsets[doc_indices], ends - starts], ["start", "length"]
    )
    return pa.table(
        {
            **dict(zip(docs.column_names, docs.columns)),
            "text": pc.if_else(docs["text"].is_valid(), deduplicated, None),
            "n_words": np.diff(word_offsets),
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed": to_lists(removed_spans, span_offsets),
        }
    )


def _merge_overlapping_windows(
    starts: np.ndarray, window: int, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted overlapping or adjacent windows into (document index, start, end) spans."""
    doc_indices = np.searchsorted(word_offsets, starts, side="right") - 1
    is_span_start = run_start_mask(doc_indices)
    is_span_start[1:] |= np.diff(starts) > window
    return (
        doc_indices[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )
