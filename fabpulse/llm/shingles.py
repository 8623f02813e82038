"""Vectorized shingling and MinHash half-key computation for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from fabpulse.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from fabpulse.llm.words import HASH_MULTIPLIER, Words, hash_spans, hash_words


def shingle_sets(texts: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, with offsets.

    ASCII letters are lowercased before hashing.
    """
    words = Words.of(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_hashes = hash_words(words.vocabulary)[words.codes]
    hashes = hash_spans(
        word_hashes, starts, starts + np.repeat(widths, shingle_counts)
    ).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, parent_indices(offsets))
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def minhash_half_keys(
    shingles: np.ndarray, offsets: np.ndarray, keys: int, minhashes: int
) -> np.ndarray:
    """Return ``keys`` hashes per set, each combining ``minhashes`` independent MinHash values.

    Empty sets get all zeros.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles ^ (shingles >> 32)).astype(np.uint32) | np.uint32(1)
    result = np.zeros((len(offsets) - 1, keys), np.uint64)
    # Use the legacy RandomState because its stream is stable across NumPy versions.
    multipliers = (
        np.random.RandomState(0).randint(2**32, size=(keys, minhashes), dtype=np.uint32)
        | 1
    )
    for key_index, key_multipliers in enumerate(multipliers):
        key = np.full(len(non_empty), key_index + 1, np.uint64)
        for multiplier in key_multipliers:
            key = key * HASH_MULTIPLIER + np.minimum.reduceat(
                values * multiplier, offsets[non_empty]
            )
        result[non_empty, key_index] = key
    return result.view(np.int64)
