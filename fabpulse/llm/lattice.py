"""A lattice of all possible segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fabpulse.llm.arrays import (
    ArrowColumn,
    from_strings,
    numbers,
    parent_indices,
    run_start_mask,
    stable_argsort,
)

# Marker prepended to every word, and therefore the prefix of word-initial pieces.
WORD_START = b" "


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. Transition ``i`` (``256 * parent + byte``) leads to node ``i + 1``."""

    steps: pa.Array
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie, assigning piece ids in input order."""
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        piece_ids = [
            node_to_piece.get(node, -1) for node in range(len(transitions) + 1)
        ]
        return cls(
            pa.array(list(transitions), pa.int32()), np.array(piece_ids, np.int32)
        )


class Lattice:
    """A graph with a node at each byte boundary of each word and an edge for each matching piece.

    Forward and backward passes run in natural log space, byte by byte, vectorised over all words.
    """

    def __init__(self, words: ArrowColumn, trie: PieceTrie) -> None:
        data, offsets = from_strings(words)
        # Insert a marker before each word, and a sentinel at its last node that no piece can cross.
        data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(WORD_START))
        offsets = offsets + 2 * np.arange(len(offsets))
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._word_at = parent_indices(offsets)

        edges = []
        starts = np.delete(np.arange(len(data), dtype=np.int32), self._last)
        nodes = np.zeros(len(starts), np.int32)
        while len(starts):
            transitions = pc.index_in(
                256 * nodes + data[starts + len(edges)], trie.steps
            )
            starts = starts[numbers(transitions.is_valid())]
            nodes = numbers(transitions.drop_null()) + 1
            piece_ids = trie.pieces[nodes]
            match_starts = starts[piece_ids >= 0]
            edges.append(
                np.stack(
                    [
                        match_starts,
                        match_starts + len(edges) + 1,
                        piece_ids[piece_ids >= 0],
                    ]
                )
            )
        edges = np.concatenate(edges, axis=1)
        depth = edges[1] - self._first[self._word_at[edges[1]]]
        order = stable_argsort(depth)
        self._start, self._end, self._piece = edges.take(order, axis=1)
        bounds = [*np.flatnonzero(run_start_mask(depth[order])), len(order)]
        self._by_depth = [slice(a, b) for a, b in pairwise(bounds)]

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return self._forward(log_probs[self._piece])[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        weights = log_probs[self._piece]
        forward = self._forward(weights)
        backward = self._sweep(
            self._last, self._end, self._start, weights, self._by_depth[::-1]
        )
        word_indices = self._word_at[self._start]
        log_posteriors = (
            forward[self._start]
            + weights
            + backward[self._end]
            - forward[self._last][word_indices]
        )
        return np.bincount(
            self._piece,
            np.exp(log_posteriors) * word_counts[word_indices],
            len(log_probs),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._first, self._start, self._end, weights, self._by_depth)

    def _sweep(
        self,
        initial_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        levels: list[slice],
    ) -> np.ndarray:
        log_totals = np.full(len(self._word_at), -np.inf)
        log_totals[initial_nodes] = 0.0
        for level in levels:
            np.logaddexp.at(
                log_totals, targets[level], log_totals[sources[level]] + weights[level]
            )
        return log_totals
