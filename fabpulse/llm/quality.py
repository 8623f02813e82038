"""A weakly supervised quality classifier that needs no labeled documents.

Overlapping labeling functions vote on every document. From the vote pattern counts, a label model
estimates each function's accuracy, and thus the probability that a document is high quality. These
posteriors are the soft labels for a logistic regression on hashed features, which can also score
texts on which the functions abstain or disagree (Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabpulse.llm.arrays import BATCH_BYTES, rebatch_by_size, numbers
from fabpulse.llm.columns import apply_text_udf, sample, text_or_empty
from fabpulse.llm.label_model import LabelModel, sigmoid
from fabpulse.llm.text_profile import FEATURE_BITS, LABELING_FUNCTIONS, TextProfile

_VOTE_PATTERN_SHAPE = (3,) * len(LABELING_FUNCTIONS)
_DOCUMENTS_PER_TASK = 1000
_NUM_FEATURES = 2**FEATURE_BITS
_PENALTY, _STEPS = 1e-4, 120
# An abusive text meets both thresholds: distinct insults, and insults as a fraction of its words.
_ABUSIVE_KINDS, _ABUSIVE_SHARE = 2, 0.002


@dataclass(frozen=True)
class QualityScorer:
    """A linear model on hashed features, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    def judge(self, text: Column | str = "text", min_score: float = 0.5) -> Column:
        """Score each full text, returning a struct of ``score``, ``is_abusive`` and ``keep``.

        The score is the probability that the text is good prose, or 0 if it is null or has no
        letters. Insults are not reflected in a text's structure, so they act as a hard filter
        rather than a vote: a text is kept if it reaches ``min_score`` and is not abusive.
        """
        return_type = "struct<score: double, is_abusive: boolean, keep: boolean>"
        return apply_text_udf(
            partial(self._judge, min_score=min_score), text, return_type
        )

    def _judge(self, texts: pa.Array, min_score: float) -> pa.Array:
        profile = TextProfile(texts)
        log_odds = sum(
            np.bincount(
                text_indices, self.weights[feature_indices] * values, len(texts)
            )
            for text_indices, feature_indices, values in profile.features()
        )
        score = np.where(profile.letters > 0, sigmoid(log_odds), 0.0)
        total_insults, distinct_insults = profile.insults()
        is_abusive = (distinct_insults >= _ABUSIVE_KINDS) & (
            total_insults >= _ABUSIVE_SHARE * profile.words.counts
        )
        columns = [score, is_abusive, (score >= min_score) & ~is_abusive]
        return pa.StructArray.from_arrays(columns, ["score", "is_abusive", "keep"])


def fit_label_model(docs: DataFrame) -> tuple[LabelModel, int]:
    """Fit the label model on all rows and return it with the row count.

    Only vote pattern counts are collected to the driver.
    """
    patterns = docs.select(
        apply_text_udf(_vote_patterns, "text", "long").alias("pattern")
    )
    pattern_counts = patterns.groupBy("pattern").count().toArrow().sort_by("pattern")
    votes = np.column_stack(
        np.unravel_index(numbers(pattern_counts["pattern"]), _VOTE_PATTERN_SHAPE)
    )
    counts = numbers(pattern_counts["count"])
    return LabelModel.fit(votes, counts), int(counts.sum())


def fit_quality_scorer(docs: DataFrame, sample_size: int = 8000) -> QualityScorer:
    """Fit the label model on all rows, and the linear model on at most ``sample_size`` of them.

    The regression is fitted on random partitions of the sample and the weights are averaged (Mann
    et al., 2009). Null text is treated as empty, and duplicate rows are counted separately. If the
    input is empty, every text containing a letter scores 0.5.
    """
    label_model, num_docs = fit_label_model(docs)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    num_partitions = max(1, min(num_docs, sample_size) // _DOCUMENTS_PER_TASK)
    avg_weights = (
        sample(texts, sample_size, num_docs, "doc_id", "text")
        .repartition(num_partitions)
        .mapInArrow(
            partial(_fit_partition, model=label_model), "slot long, weight double"
        )
        .groupBy("slot")
        .agg((F.sum("weight") / num_partitions).alias("weight"))
        .toArrow()
    )
    weights = np.bincount(
        numbers(avg_weights["slot"]), numbers(avg_weights["weight"]), _NUM_FEATURES
    )
    return QualityScorer(label_model, weights)


def _vote_patterns(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.ravel_multi_index(TextProfile(texts).votes().T, _VOTE_PATTERN_SHAPE)
    )


def _fit_partition(
    batches: Iterable[pa.RecordBatch], model: LabelModel
) -> Iterator[pa.RecordBatch]:
    flat_indices, values, targets = [], [], []
    for docs in rebatch_by_size(batches, limit=BATCH_BYTES // 4):
        profile = TextProfile(docs["text"])
        text_indices, cols, batch_values = map(np.concatenate, zip(*profile.features()))
        rows = text_indices.astype(np.int64) + sum(map(len, targets))
        unique_indices, inverse = np.unique(
            rows * _NUM_FEATURES + cols, return_inverse=True
        )
        flat_indices.append(unique_indices)
        values.append(np.bincount(inverse, batch_values))
        targets.append(model.posterior(profile.votes()))
    if targets:
        rows, cols = np.divmod(np.concatenate(flat_indices), _NUM_FEATURES)
        weights = _fit_logistic_regression(
            rows, cols, np.concatenate(values), np.concatenate(targets)
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )


def _fit_logistic_regression(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression on a sparse COO matrix using Nesterov acceleration."""
    lipschitz_bound = np.square(values).sum() / (4 * len(targets)) + _PENALTY
    weights = lookahead = np.zeros(_NUM_FEATURES)
    for step in range(_STEPS):
        errors = (sigmoid(np.bincount(rows, lookahead[cols] * values)) - targets) / len(
            targets
        )
        gradient = (
            np.bincount(cols, errors[rows] * values, _NUM_FEATURES)
            + _PENALTY * lookahead
        )
        weights, prev_weights = lookahead - gradient / lipschitz_bound, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
