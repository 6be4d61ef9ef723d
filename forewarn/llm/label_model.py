"""Estimate the accuracy of labeling functions without ground-truth labels (Dawid and Skene, 1979).

A vote is +1 (good), -1 (bad) or 0 (abstain). Each item belongs to the good class or to one of several bad classes, and
labeling functions are assumed to be conditionally independent given the class. With a single bad class, the functions
that detect the most common defect would cause items with any other defect to be classified as good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

# Priors: the fraction of good items, and the probability that a labeling function votes bad on a class that it targets
# and on any other class. `_INITIAL_WEIGHT` is the strength of these priors as a pseudocount of votes.
_START_GOOD_SHARE = 0.7
_START_ON_KNOWN = 0.7
_START_ON_OTHER = 0.02
_INITIAL_WEIGHT = 10
_MIN_KNOWN_BAD_RATE = 0.3
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Parameters of a Dawid-Skene label model.

    `shares` holds the class proportions, with the good class first. `objections` holds, per class and labeling
    function, the probability of a bad vote given that the function does not abstain.
    """

    shares: np.ndarray
    objections: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that a vote is correct, per class and labeling function."""
        return np.vstack([1 - self.objections[0], self.objections[1:]])

    def posterior(self, votes: list[Column]) -> Column:
        """Return the posterior probability that an item is good, given its votes."""
        log_probs = np.log(
            np.stack(
                [self.objections, np.ones_like(self.objections), 1 - self.objections],
                axis=-1,
            )
        )
        normalizer = lit(1.0)
        for prior_odds, log_ratios in zip(
            self.shares[1:] / self.shares[0], log_probs[1:] - log_probs[0], strict=True
        ):
            terms = (
                lit(weights)[vote + 1]
                for weights, vote in zip(log_ratios.tolist(), votes, strict=True)
            )
            normalizer += float(prior_odds) * exp(sum(terms))
        return 1 / normalizer


def fit_label_model(
    rows: DataFrame, votes: list[Column], kinds: Sequence[Sequence[bool]]
) -> LabelModel:
    """Fit the model on all rows by expectation-maximisation. `kinds` marks the labeling functions targeting each bad class.

    A single aggregation counts the rows per vote pattern. There are at most 3 ** len(votes) patterns, and their counts
    are all that the iterations need. Each labeling function is constrained to be no worse than chance and to keep a
    minimum bad-vote rate on the classes that it targets, so a bad class can't degenerate into a second good class.
    """
    pattern_counts = (
        rows.groupBy(*(vote.alias(f"vote_{i}") for i, vote in enumerate(votes)))
        .count()
        .collect()
    )
    table = np.array(sorted(pattern_counts), np.int64).reshape(-1, len(votes) + 1)
    good_votes = table[:, :-1] > 0
    bad_votes = table[:, :-1] < 0
    counts = table[:, -1:]

    target_mask = np.array([[False] * len(votes), *kinds])
    class_probs = np.array(
        [_START_GOOD_SHARE, *[(1 - _START_GOOD_SHARE) / len(kinds)] * len(kinds)]
    )
    model = prior = LabelModel(
        class_probs, np.where(target_mask, _START_ON_KNOWN, _START_ON_OTHER)
    )
    prev_posteriors = 0.0
    for _ in range(_MAX_STEPS):
        log_joint = (
            np.log(model.shares)
            + bad_votes @ np.log(model.objections.T)
            + good_votes @ np.log1p(-model.objections.T)
        )
        posteriors = np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=_TOLERANCE):
            break
        expected_counts = (counts * posteriors).T
        prev_posteriors = posteriors
        vote_totals = expected_counts @ (good_votes | bad_votes) + _INITIAL_WEIGHT
        bad_rates = (
            expected_counts @ bad_votes + _INITIAL_WEIGHT * prior.objections
        ) / vote_totals
        class_probs = (expected_counts.sum(axis=1) + _INITIAL_WEIGHT * prior.shares) / (
            counts.sum() + _INITIAL_WEIGHT
        )
        model = LabelModel(
            class_probs,
            np.maximum(
                bad_rates, np.maximum(bad_rates[0], _MIN_KNOWN_BAD_RATE * target_mask)
            ),
        )
    return model
