"""Estimates labeler accuracies from their votes alone, without ground-truth labels.

Votes are assumed conditionally independent given the true class (Dawid and Skene, 1979), and
abstentions carry no information. Only the row count per vote pattern matters, so Spark aggregates
those counts over all rows, and expectation-maximisation runs on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YES, ABSTAIN, NO = 1, 0, -1

# There are 3 ** labelers vote patterns, so this bounds the size of the collected counts.
MAX_LABELERS = 12

# Priors as (correct, incorrect) pseudo-counts. A labeler rarely votes NO on a positive row, but
# it detects only some kinds of negative rows.
_BELIEVED_SENSITIVITY = (19, 1)
_BELIEVED_SPECIFICITY = (2, 2)
_BELIEVED_ACCURACY = (16, 4)
_MIN_MARGIN_OVER_CHANCE = 0.02
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler sensitivity and specificity, and the prior probability of the positive class."""

    labelers: tuple[str, ...]
    sensitivity: np.ndarray
    specificity: np.ndarray
    prior: float

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and each labeler's log-likelihood ratios for YES and NO."""
        return (
            float(np.log(self.prior / (1 - self.prior))),
            np.log(self.sensitivity / (1 - self.specificity)),
            np.log((1 - self.sensitivity) / self.specificity),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        prior_log_odds, yes_weights, no_weights = self.evidence()
        return 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + (votes == YES) @ yes_weights
                    + (votes == NO) @ no_weights
                )
            )
        )

    def posterior_column(self, vote_cols: Sequence[Column]) -> Column:
        """Return :meth:`posterior` as a Spark expression, given one vote column per labeler."""
        prior_log_odds, yes_weights, no_weights = self.evidence()
        log_odds = F.lit(prior_log_odds)
        for vote_col, yes_weight, no_weight in zip(
            vote_cols, yes_weights.tolist(), no_weights.tolist(), strict=True
        ):
            log_odds += F.get(F.lit([no_weight, 0.0, yes_weight]), vote_col - NO)
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame, votes: Column, labelers: Sequence[str], symmetric: bool = False
) -> LabelModel:
    """Fit on all of ``df``. ``votes`` is an array of ``YES``, ``NO`` or ``ABSTAIN`` per labeler."""
    if len(labelers) > MAX_LABELERS:
        raise ValueError(f"at most {MAX_LABELERS} labelers are supported")
    pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
    patterns = np.array([row[0] for row in pattern_counts]).reshape(-1, len(labelers))
    return fit_em(
        patterns, np.array([row[1] for row in pattern_counts]), labelers, symmetric
    )


def fit_em(
    patterns: np.ndarray,
    counts: np.ndarray,
    labelers: Sequence[str],
    symmetric: bool = False,
) -> LabelModel:
    """Run expectation-maximisation to convergence. Empty input returns the priors.

    ``symmetric`` fits one accuracy per labeler for both classes and fixes the class prior at 0.5.
    Use it for labelers that mostly vote one way, whose two accuracies are not identifiable.
    Labelers are constrained to be no worse than chance, which prevents label switching.
    """
    yes_votes = (patterns == YES).astype(float)
    no_votes = (patterns == NO).astype(float)

    def estimate_accuracy(
        correct: np.ndarray, incorrect: np.ndarray, pseudo_counts: tuple[int, int]
    ) -> np.ndarray:
        return (correct + pseudo_counts[0]) / (correct + incorrect + sum(pseudo_counts))

    pos_counts = neg_counts = posterior = np.zeros(len(counts))
    while True:
        if symmetric:
            correct, incorrect = (
                pos_counts @ yes_votes + neg_counts @ no_votes,
                pos_counts @ no_votes + neg_counts @ yes_votes,
            )
            accuracy = estimate_accuracy(correct, incorrect, _BELIEVED_ACCURACY)
            sensitivity = specificity = np.maximum(
                accuracy, 0.5 + _MIN_MARGIN_OVER_CHANCE
            )
            prior = 0.5
        else:
            sensitivity = estimate_accuracy(
                pos_counts @ yes_votes, pos_counts @ no_votes, _BELIEVED_SENSITIVITY
            )
            specificity = estimate_accuracy(
                neg_counts @ no_votes, neg_counts @ yes_votes, _BELIEVED_SPECIFICITY
            )
            specificity = np.maximum(specificity, 1 - sensitivity)
            prior = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
        model = LabelModel(tuple(labelers), sensitivity, specificity, float(prior))
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - prev_posterior).max(initial=0) <= _TOLERANCE:
            return model
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
