"""Quality classifier inputs for a batch of texts: labeling function votes and hashed features."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fabpulse.llm.arrays import (
    ArrowColumn,
    numbers,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from fabpulse.llm.label_model import ABSTAIN, GOOD, JUNK
from fabpulse.llm.words import HASH_MULTIPLIER, Words, hash_words, map_characters

FEATURE_BITS = 16
_LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(6)
# Sentence terminators and other prose punctuation in common scripts.
_STOPS = ".!?…。！？।؟"
_PROSE_MARKS = ",;:'\"¡¿、，；：،"
# Common English insults.
INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic
    scum scumbag stupid trash worthless""".split()
)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes by comparing one ratio signal against two thresholds.

    It abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good_below: float
    junk_above: float
    min_words: int = 1


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.03, 0.08),
    LabelingFunction("non_letters", 0.12, 0.27, min_words=10),
    LabelingFunction("capitals", 0.15, 0.4, min_words=5),
    LabelingFunction("words_without_letters", 0.1, 0.25, min_words=10),
    LabelingFunction("decorated_words", 0.1, 0.35, min_words=5),
    LabelingFunction("sentence_ends", 0.3, 0.6, min_words=20),
    LabelingFunction("commonest_word", 0.12, 0.2, min_words=20),
    LabelingFunction("echoed_words", 0.1, 0.25, min_words=10),
    LabelingFunction("repeated_trigrams", 0.2, 0.5, min_words=20),
)


class TextProfile:
    """A tokenized batch of texts and their document-level quality ``signals``."""

    def __init__(self, texts: ArrowColumn) -> None:
        words = self.words = Words.of(texts)
        char_classes, char_offsets = map_characters(
            words.vocabulary, _classify_character
        )
        char_classes = char_classes.astype(np.uint8)
        word_lengths = np.diff(char_offsets)
        n_letters = segment_sums(char_classes <= _CAPITAL, char_offsets)
        n_upper = segment_sums(char_classes == _CAPITAL, char_offsets)
        n_non_alnum = segment_sums(char_classes >= _STOP, char_offsets)
        n_symbols = segment_sums(char_classes == _SYMBOL, char_offsets)
        first_class = char_classes[char_offsets[:-1]]
        last_class = char_classes[char_offsets[1:] - 1]
        shape_parts = [
            first_class,
            last_class,
            *(np.minimum(n, 3) for n in (n_letters, n_upper, n_non_alnum, n_symbols)),
        ]
        self._shapes = np.ravel_multi_index(shape_parts, (6, 6, 4, 4, 4, 4)).astype(
            np.int32
        )
        self._text_of = parent_indices(words.offsets)
        self._echoes = self._equals_earlier(1) | self._equals_earlier(2)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return segment_sums(per_word[words.codes], words.offsets)

        n_words = words.counts
        n_chars = sum_per_text(word_lengths)
        self.letters = sum_per_text(n_letters)
        ratios = {
            "symbols": (sum_per_text(n_symbols), n_chars),
            "non_letters": (n_chars - self.letters, n_chars),
            "capitals": (sum_per_text(n_upper), self.letters),
            "words_without_letters": (sum_per_text(n_letters == 0), n_words),
            "decorated_words": (
                sum_per_text((n_non_alnum >= 2) & (4 * n_non_alnum >= word_lengths)),
                n_words,
            ),
            "sentence_ends": (sum_per_text(last_class == _STOP), n_words),
            "commonest_word": (self._commonest_word(), n_words),
            "echoed_words": (segment_sums(self._echoes, words.offsets), n_words),
            "repeated_trigrams": (self._repeated_trigrams(), n_words),
        }
        self.signals = {
            name: count / np.maximum(total, 1)
            for name, (count, total) in ratios.items()
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeling function."""
        votes = np.full((len(self.letters), len(LABELING_FUNCTIONS)), ABSTAIN, np.int8)
        for column, lf in zip(votes.T, LABELING_FUNCTIONS):
            ratio = self.signals[lf.signal]
            is_eligible = self.words.counts >= lf.min_words
            column[is_eligible & (ratio < lf.good_below)] = GOOD
            column[is_eligible & (ratio > lf.junk_above)] = JUNK
        return votes

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each group of hashed features as (text index, feature index, value) arrays.

        Duplicate entries are additive. The groups are a bias term, words, word shape bigrams, and
        signals binned in steps of 0.05.
        """
        words = self.words
        text_indices = np.arange(len(self.letters))
        yield text_indices, np.zeros_like(text_indices), np.ones(len(text_indices))

        word_weights = (1 / np.maximum(words.counts, 1))[self._text_of]
        yield self._text_of, _feature_indices(hash_words(words.vocabulary))[
            words.codes
        ], word_weights

        shapes = 2 * self._shapes[words.codes] + self._echoes
        prev_shapes = np.where(run_start_mask(self._text_of), 0, np.roll(shapes, 1) + 1)
        yield self._text_of, _feature_indices(
            prev_shapes << 16 | shapes
        ), 4 * word_weights

        for lf_index, lf in enumerate(LABELING_FUNCTIONS):
            eligible = np.flatnonzero(words.counts >= lf.min_words)
            scaled_signal = 20 * self.signals[lf.signal][eligible]
            # Bins are cumulative, so an unseen extreme value scores like the most extreme seen one.
            rows, bins = np.nonzero(scaled_signal[:, None] >= np.arange(1, 21))
            yield eligible[rows], _feature_indices(-1 - 32 * lf_index - bins), np.full(
                len(rows), 0.5
            )

    def insults(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and distinct insult counts for each text."""
        normalized = pc.utf8_trim(
            pc.ascii_lower(self.words.vocabulary.view(pa.string())), ".,;:!?\"'()"
        )
        insult_ids = numbers(pc.index_in(normalized, pa.array(INSULTS)).fill_null(-1))[
            self.words.codes
        ]
        counts = np.zeros((len(self.letters), len(INSULTS)), int)
        np.add.at(
            counts, (self._text_of[insult_ids >= 0], insult_ids[insult_ids >= 0]), 1
        )
        return counts.sum(axis=1), np.count_nonzero(counts, axis=1)

    def _equals_earlier(self, lag: int) -> np.ndarray:
        codes = self.words.codes
        text_indices = self._text_of
        is_equal = np.zeros(len(codes), bool)
        is_equal[lag:] = codes[lag:] == codes[:-lag]
        is_equal[lag:] &= text_indices[lag:] == text_indices[:-lag]
        return is_equal

    def _commonest_word(self) -> np.ndarray:
        keys = np.sort(self._text_of.astype(np.int64) << 32 | self.words.codes)
        starts = np.flatnonzero(run_start_mask(keys))
        max_counts = np.zeros(len(self.words.counts), np.int64)
        np.maximum.at(max_counts, keys[starts] >> 32, np.diff(starts, append=len(keys)))
        return max_counts

    def _repeated_trigrams(self) -> np.ndarray:
        codes = self.words.codes.astype(np.uint64)
        text_indices = self._text_of.astype(np.uint64)
        hashes = (
            (codes[:-2] * HASH_MULTIPLIER + codes[1:-1]) * HASH_MULTIPLIER + codes[2:]
        ) * HASH_MULTIPLIER
        keys = np.sort(
            (text_indices[2:] << 44 | hashes >> 20)[
                text_indices[:-2] == text_indices[2:]
            ]
        )
        repeat_text_indices = (keys[~run_start_mask(keys)] >> 44).astype(np.int64)
        return np.bincount(repeat_text_indices, minlength=len(self.words.counts))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in _STOPS:
        return _STOP
    is_punctuation = character in _PROSE_MARKS or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
        "Zs",
    )
    return _PUNCTUATION if is_punctuation else _SYMBOL


def _feature_indices(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * HASH_MULTIPLIER >> (64 - FEATURE_BITS)).astype(
        np.int32
    )
