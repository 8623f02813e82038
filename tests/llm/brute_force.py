"""Brute-force reference implementations of the text operators, over (id, text) rows."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from fabpulse.llm.pretokens import SPLIT_PATTERN


def split(text: str | None) -> list[bytes]:
    """Split text into words, using bytes so that only ASCII whitespace is a delimiter."""
    return (text or "").encode().split()


def remove_duplicate_spans(rows: Iterable[tuple], window: int) -> list[tuple]:
    """Deduplicate word spans and return (id, word count, removed count, remaining text) rows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            if (span := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(span)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), b" ".join(remaining_words))
        )
    return results


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def group_by_shingle_similarity(rows: Sequence[tuple], width: int) -> list[tuple]:
    """Cluster at Jaccard similarity >= 0.8 and return (id, shingle count, min id in cluster) rows."""
    shingle_sets = []
    for _, text in rows:
        words = [word.lower() for word in split(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    pairs = combinations(enumerate(shingle_sets), 2)
    overlapping = ((i, a, j, b) for (i, a), (j, b) in pairs if not a.isdisjoint(b))
    edges = [
        (i, j) for i, a, j, b in overlapping if 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = find_connected_components(range(len(rows)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min_non_null_id(rows[j][0] for j in components[i]),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> Encoding:
    """Build a reference tiktoken encoding for tokenizing whole texts."""
    return Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize_and_chunk(
    rows: Iterable[tuple], tokenizer: Path, capacity: int
) -> list[tuple]:
    """Tokenize whole texts and return (id, start, length, document length, token ids) per chunk."""
    hf_tokenizer = Tokenizer.from_file(str(tokenizer))
    hf_tokenizer.encode_special_tokens = True
    results = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {
            start: token_ids[start : start + capacity]
            for start in range(0, len(token_ids), capacity)
        }
        results += [
            (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]
    return results
