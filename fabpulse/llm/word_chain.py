"""A linear-chain conditional random field (CRF) over words, vectorized across a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fabpulse.llm.arrays import (
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from fabpulse.llm.words import HASH_MULTIPLIER, hash_spans, map_characters

_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class WordFeatures:
    """Hashed word features. Word ``i`` has feature indices ``slots[:, offsets[i]:offsets[i + 1]]``.

    Each word is reduced to its lowercased letters and padded with a boundary marker on both sides.
    Each resulting character has a column with the n-grams of length one to three that start there.
    A fourth row holds the three-letter prefix and suffix, and the word's lexicon feature. Index 0
    means no feature.
    """

    slots: np.ndarray
    offsets: np.ndarray
    identities: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, lexicon: np.ndarray, bits: int) -> WordFeatures:
        """Extract features for each word in ``vocabulary``.

        ``lexicon`` holds the hashes (``identities``) of the words that get a lexicon feature.
        """
        code_points, offsets = map_characters(
            vocabulary, lambda c: ord(c.lower()[0]) * c.isalpha()
        )
        letter_offsets = lengths_to_offsets(segment_sums(code_points > 0, offsets))
        code_points = np.insert(
            code_points[code_points > 0], np.repeat(letter_offsets, 2)[1:-1], _BOUNDARY
        )
        offsets = letter_offsets + 2 * np.arange(len(letter_offsets))
        starts, ends = offsets[:-1], offsets[1:]
        code_points = code_points.astype(np.uint32)
        word_hashes = hash_spans(code_points * HASH_MULTIPLIER, starts, ends)

        slots = np.zeros((4, len(code_points)), np.int32)
        ngram_hashes = np.ones(len(code_points), np.uint32)
        for row in range(4):
            ngram_hashes = (
                ngram_hashes ^ (ngram_hashes >> 15)
            ) * _HASH_MULTIPLIER + np.roll(code_points, -row)
            slots[row] = (ngram_hashes * _HASH_MULTIPLIER) >> (32 - bits)
            for offset_from_end in range(1, row + 1):
                slots[row, np.maximum(ends - offset_from_end, starts)] = 0
        affix_starts = np.concatenate([starts, np.maximum(ends - 4, starts)])
        affix_slots = slots[3, affix_starts]
        slots[3] = 0
        slots[3, affix_starts] = affix_slots
        in_lexicon = numbers(pc.is_in(word_hashes, pa.array(lexicon)))
        slots[3, ends - 1] = (word_hashes >> (64 - bits)) * in_lexicon
        empty_word_starts = starts[ends - starts == 2]
        slots[:, empty_word_starts] = slots[:, empty_word_starts + 1] = 0
        return cls(slots, offsets, word_hashes)

    @property
    def letters(self) -> np.ndarray:
        """The number of letters in each word."""
        return np.diff(self.offsets) - 2

    def take(self, indices: np.ndarray) -> WordFeatures:
        """Return the features of the words at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        slots = self.slots.take(concat_ranges(self.offsets[indices], lengths), axis=1)
        return WordFeatures(
            slots, lengths_to_offsets(lengths), self.identities[indices]
        )


class LinearChainCRF:
    """A CRF with per-label feature ``weights`` and a matrix of label ``transitions``."""

    def __init__(self, num_labels: int, bits: int) -> None:
        self.weights = np.zeros((2**bits, num_labels), np.float32)
        self.transitions = np.zeros((num_labels, num_labels), np.float32)

    def potentials(self, features: WordFeatures) -> np.ndarray:
        """Return each word's unary potentials, relative to its highest-scoring label."""
        column_scores = sum(self.weights.take(row, axis=0) for row in features.slots)
        scores = segment_sums(column_scores, features.offsets)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def marginals(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-word label marginals and expected transition counts with forward-backward.

        Sequences are packed in time-major order, longest first, so each step advances all of them.
        """
        lengths = np.diff(offsets)
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = lengths_to_offsets(batch_sizes)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        packed_indices = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + parent_indices(step_offsets)
        unary = potentials.take(packed_indices, axis=0)
        transitions = np.exp(self.transitions)
        ones = np.ones_like(transitions)
        # Pair each step after the first with the previous step's rows for sequences still active.
        step_bounds = list(pairwise(step_offsets.tolist()))
        step_pairs = [
            (slice(a, a + d - c), slice(c, d))
            for (a, _), (c, d) in pairwise(step_bounds)
        ]

        forward = unary / unary.dot(ones)
        for prev, curr in step_pairs:
            unnormalized = forward[prev].dot(transitions) * unary[curr]
            scale = unnormalized.dot(ones)
            forward[curr] = unnormalized / scale
            unary[curr] /= scale
        backward = np.ones_like(unary)
        pairwise_sums = np.zeros_like(transitions)
        for prev, curr in reversed(step_pairs):
            message = unary[curr] * backward[curr]
            backward[prev] = message.dot(transitions.T)
            pairwise_sums += forward[prev].T.dot(message)
        forward *= backward
        backward[packed_indices] = forward / forward.dot(ones)
        return backward, pairwise_sums * transitions


class CRFTrainer:
    """Maximizes a CRF's conditional likelihood with mini-batch AdaGrad."""

    def __init__(self, crf: LinearChainCRF) -> None:
        self._field = crf
        self._weight_squares = np.ones_like(crf.weights)
        self._transition_squares = np.ones_like(crf.transitions)

    def learn(
        self, features: WordFeatures, labels: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run one gradient step on a batch of labeled word sequences."""
        crf = self._field
        expected, expected_transitions = crf.marginals(
            crf.potentials(features), offsets
        )
        observed = np.eye(len(expected_transitions), dtype=np.float32)[labels]
        bigram_starts = np.flatnonzero(np.diff(parent_indices(offsets)) == 0)
        gradient = (
            observed[bigram_starts].T @ observed[bigram_starts + 1]
            - expected_transitions
        )
        self._transition_squares += gradient**2
        crf.transitions += gradient / np.sqrt(self._transition_squares)

        slots = features.slots.ravel()
        errors = np.tile(
            (observed - expected)[parent_indices(features.offsets)].T,
            len(features.slots),
        )
        active_slots = np.flatnonzero(np.bincount(slots)[1:]) + 1
        gradient = np.stack(
            [np.bincount(slots, row)[active_slots] for row in errors], axis=1
        )
        self._weight_squares[active_slots] += gradient**2
        crf.weights[active_slots] += (
            _LEARNING_RATE * gradient / np.sqrt(self._weight_squares[active_slots])
        )
