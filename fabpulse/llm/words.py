"""Batch tokenization with dictionary encoding, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fabpulse.llm.arrays import (
    ArrowColumn,
    from_strings,
    numbers,
    lengths_to_offsets,
    to_binary,
)

# An odd multiplier with well-mixed bits (2**64 / golden ratio) and its inverse modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded UTF-8 words for a batch of texts.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> Words:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        data, byte_offsets = from_strings(texts)
        starts, ends = word_spans(data, byte_offsets)
        encoded = to_binary(
            data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            numbers(encoded.indices),
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def word_spans(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end in ``data``, where ``byte_offsets`` delimits the texts."""
    in_word = _is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_words(vocabulary: ArrowColumn, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each byte string. With seed 42 it matches Spark's ``xxhash64``."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    hash_func = xxhash.xxh64_intdigest
    return np.array([hash_func(word, seed) for word in words], np.uint64)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the Karp-Rabin hash of each span ``hashes[start:end]`` in constant time per span."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * np.cumprod(
        np.full(len(hashes), _HASH_MULTIPLIER_INVERSE)
    )[starts]


def map_characters(
    vocabulary: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character of each word to an integer, and return the values with per-word offsets.

    ``func`` is called once per distinct character.
    """
    data, _ = from_strings(vocabulary)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points).astype(np.int32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], lengths_to_offsets(
        numbers(pc.utf8_length(vocabulary.view(pa.string())))
    )
