"""Shared helpers for byte-level BPE tokenizers: vocabulary paths and pre-tokenization."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from fabpulse.llm.arrays import (
    ArrowColumn,
    gather_lists,
    from_strings,
    numbers,
    lengths_to_offsets,
    release_memory,
    to_binary,
    to_lists,
)
from fabpulse.llm.words import Words

# Standard byte-level BPE split pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_CHUNKS_PER_STRING = 256

# Maps a list of strings to their token ids and the byte length of each token.
Tokenize = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if directory := directory or os.environ.get("TOKENIZER_DIR"):
        return Path(directory, name)
    raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")


def tokenize_by_chunks(
    texts: ArrowColumn, tokenize: Tokenize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts and their offsets, tokenizing each distinct chunk only once.

    A chunk starts at a space followed by a non-whitespace character. ``SPLIT_PATTERN`` always
    splits there, and matches on either side are independent. Chunks can therefore be deduplicated
    and concatenated without changing any token.
    """
    chunks, chunk_offsets = _split_into_chunks(texts)
    release_memory()
    chunk_bytes, byte_offsets = from_strings(chunks.dictionary)
    is_boundary = ~_chunk_starts(chunk_bytes, byte_offsets)[byte_offsets]
    is_boundary[::_CHUNKS_PER_STRING] = True
    tokens, lengths = tokenize(
        to_binary(chunk_bytes, byte_offsets[is_boundary]).cast(pa.string()).to_pylist()
    )

    tokens_by_chunk = to_lists(
        tokens, np.searchsorted(lengths_to_offsets(lengths), byte_offsets)
    )
    return gather_lists(tokens_by_chunk, numbers(chunks.indices), chunk_offsets)


def _split_into_chunks(texts: ArrowColumn) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = from_strings(texts)
    is_boundary = _chunk_starts(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return to_binary(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets.astype(np.int32)
    )


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_indices] = ~_WHITESPACE_LEAD_BYTES[data[1:][space_indices]]
    is_start[offsets - 1] = False
    return is_start


def pretokenize(texts: ArrowColumn) -> Words:
    """Split each text into its ``SPLIT_PATTERN`` matches, which together cover the entire text."""
    vocabulary = []

    def split_and_encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = map(regex.compile(SPLIT_PATTERN).findall, strings)
        pretokens = pa.array(
            matches, pa.list_(pa.binary()), size=len(strings)
        ).flatten()
        encoded = pretokens.dictionary_encode()
        vocabulary.append(encoded.dictionary)
        return numbers(encoded.indices), np.diff(from_strings(pretokens)[1])

    codes, offsets = tokenize_by_chunks(texts, split_and_encode)
    return Words(vocabulary.pop(), codes, offsets)
