"""Word-level language identification with a linear-chain conditional random field (CRF).

Based on King and Abney, "Labeling the Languages of Words in Mixed-Language Documents using Weakly
Supervised Methods" (2013). Only document-level labels are needed: word spans from different
documents are concatenated into code-switched sequences, from which the CRF jointly learns word
features and transitions. A text is assigned the language covering the largest share of its letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import (
    BATCH_BYTES,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_lists,
)
from fabpulse.llm.columns import deterministic_uniform, apply_text_udf, text_or_empty
from fabpulse.llm.word_chain import LinearChainCRF, CRFTrainer, WordFeatures
from fabpulse.llm.words import Words

UNDETERMINED = "und"
_PASSAGE_CHARS = 400
_MEAN_RUN_WORDS = 16
_RUNS_PER_CHAIN = 3
_RUNS_PER_STEP = 192
_MIN_STEPS = 60


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF tagger. Inference uses only the full text and requires no shuffle."""

    languages: tuple[str, ...]
    field: LinearChainCRF
    lexicon: np.ndarray
    bits: int

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the dominant ``lang`` and ``score``, its expected share of letters.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        return apply_text_udf(
            self._identify, text, "struct<lang: string, score: double>", self._limit
        )

    def label_words(self, text: Column | str = "text") -> Column:
        """Predict each word's language; words without letters are inferred from neighbours."""
        return apply_text_udf(self._label_words, text, "array<string>", self._limit)

    @property
    def _limit(self) -> int:
        """Batch size in bytes, scaled down because memory grows with the number of languages."""
        return 2 * BATCH_BYTES // max(len(self.languages), 4)

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)

    def _tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word label marginals, per-word letter counts and per-text offsets."""
        words = Words.of(texts)
        features = WordFeatures.of(words.vocabulary, self.lexicon, self.bits)
        potentials = self.field.potentials(features).take(words.codes, axis=0)
        marginals, _ = self.field.marginals(potentials, words.offsets)
        return marginals, features.letters[words.codes], words.offsets

    def _identify(self, texts: pa.Array) -> pa.Array:
        marginals, letter_counts, offsets = self._tag(texts)
        expected_letters = segment_sums(marginals * letter_counts[:, None], offsets)
        total = expected_letters.sum(axis=1)
        is_known = (total > 0) & bool(self.languages)
        labels = np.where(
            is_known, expected_letters.argmax(axis=1), len(self.languages)
        )
        scores = np.divide(
            expected_letters.max(axis=1),
            total,
            out=np.zeros(len(total)),
            where=is_known,
        )
        return pa.StructArray.from_arrays(
            [self._names(labels), scores], ["lang", "score"]
        )

    def _label_words(self, texts: pa.Array) -> pa.Array:
        marginals, letter_counts, offsets = self._tag(texts)
        is_known = np.repeat(segment_sums(letter_counts, offsets) > 0, np.diff(offsets))
        labels = np.where(is_known, marginals.argmax(axis=1), len(self.languages))
        return to_lists(self._names(labels), offsets)


def fit_language_tagger(
    docs: DataFrame,
    max_passages: int = 4000,
    max_languages: int = 256,
    epochs: int = 2,
    bits: int = 17,
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` of labelled rows with at least one letter.

    Samples up to ``max_passages`` passages of 400 characters at random offsets, stratified equally
    across the ``max_languages`` most frequent labels. A thousand passages per language are
    sufficient. Features are hashed into ``2 ** bits`` buckets.
    """
    languages, passages = _sample_passages(docs, max_passages, max_languages)
    crf = LinearChainCRF(max(len(languages), 1), bits)
    lexicon = np.zeros(0, np.uint64)
    words = Words.of(passages["text"])
    if len(words.codes):
        word_hashes = WordFeatures.of(words.vocabulary, lexicon, bits).identities
        distinct_hashes, counts = np.unique(
            word_hashes[words.codes], return_counts=True
        )
        lexicon = distinct_hashes[counts > 1]
        labels = np.repeat(numbers(passages["label"]), words.counts)
        _train(
            crf, words, WordFeatures.of(words.vocabulary, lexicon, bits), labels, epochs
        )
    return LanguageTagger(languages, crf, lexicon, bits)


def _sample_passages(
    docs: DataFrame, max_passages: int, max_languages: int
) -> tuple[tuple[str, ...], pa.Table]:
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(sorted(ranked_languages.take(max_languages)))

    label = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    doc_count = F.get(
        F.lit(list(doc_counts.values())).cast("array<long>"), label.cast("int")
    )
    # Approximate random rank of a text within its language; the lowest ranks overall are sampled.
    rank = deterministic_uniform("doc_id", "text") * doc_count
    max_offset = F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(0))
    start = 1 + (deterministic_uniform("text", "doc_id") * max_offset).cast("int")
    sampled = (
        labelled.filter(rank < max_passages / max(len(doc_counts), 1))
        .select(rank, label, F.substring("text", start, _PASSAGE_CHARS))
        .toDF("place", "label", "text")
    )
    return (
        tuple(doc_counts),
        sampled.orderBy("place", "label").limit(max_passages).toArrow(),
    )


def _train(
    crf: LinearChainCRF,
    words: Words,
    features: WordFeatures,
    labels: np.ndarray,
    epochs: int,
) -> None:
    """Train the CRF, splitting passages into spans and shuffling them into sequences each epoch."""
    trainer = CRFTrainer(crf)
    rng = np.random.RandomState(0)
    epoch = steps = 0
    while epoch < epochs or steps < _MIN_STEPS:
        boundaries = np.flatnonzero(rng.rand(len(labels)) < 1 / _MEAN_RUN_WORDS)
        boundaries = np.union1d(boundaries, words.offsets)
        shuffled = rng.permutation(len(boundaries) - 1)
        for span_ids in np.split(
            shuffled, range(_RUNS_PER_STEP, len(shuffled), _RUNS_PER_STEP)
        ):
            lengths = boundaries[span_ids + 1] - boundaries[span_ids]
            indices = concat_ranges(boundaries[span_ids], lengths)
            sequence_offsets = np.append(
                lengths_to_offsets(lengths)[:-1:_RUNS_PER_CHAIN], len(indices)
            )
            trainer.learn(
                features.take(words.codes[indices]), labels[indices], sequence_offsets
            )
            steps += 1
        epoch += 1
