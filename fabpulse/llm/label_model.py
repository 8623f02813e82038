"""Estimate the accuracy of noisy labelling functions from their agreement alone.

Based on Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979). Each function has its own error rate, and errors are conditionally independent
given a document's true class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

JUNK, GOOD, ABSTAIN = 0, 1, 2
# Priors and their weight as a document pseudo-count: a heuristic detects only some kinds of junk,
# but rarely flags good text. EM is initialised from these values, which prevents label switching
# and degenerate estimates on a small or homogeneous corpus.
_PRIOR_ACCURACY = np.array([[0.4], [0.998]])
_PRIOR_SHARES = np.array([0.2, 0.8])
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabelModel:
    """Junk and good class priors (``shares``) and per-class ``accuracy`` of labelling functions."""

    shares: np.ndarray
    accuracy: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct rows of votes, weighted by ``counts``."""
        model = cls(_PRIOR_SHARES, np.tile(_PRIOR_ACCURACY, votes.shape[1]))
        for _ in range(iterations):
            prob_good = model.posterior(votes)
            soft_counts = np.stack([1 - prob_good, prob_good]) * counts
            correct_votes = np.stack(
                [soft_counts[label] @ (votes == label) for label in (JUNK, GOOD)]
            )
            total_votes = soft_counts @ (votes != ABSTAIN)
            class_counts = soft_counts.sum(axis=1) + _PRIOR_DOCUMENTS * _PRIOR_SHARES
            accuracy = (correct_votes + _PRIOR_DOCUMENTS * _PRIOR_ACCURACY) / (
                total_votes + _PRIOR_DOCUMENTS
            )
            model = cls(class_counts / class_counts.sum(), accuracy)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        junk_accuracy, good_accuracy = self.accuracy
        log_odds = np.log(self.shares[GOOD] / self.shares[JUNK])
        log_odds += (votes == GOOD) @ np.log(good_accuracy / (1 - junk_accuracy))
        log_odds += (votes == JUNK) @ np.log((1 - good_accuracy) / junk_accuracy)
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
