"""Train a classifier from the votes of noisy labeling functions.

Labeling function reliabilities are estimated from counts of distinct vote patterns, which Spark aggregates over all
candidates. A vote has three possible values, so the number of patterns is bounded regardless of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Priors for the positive class rate and for P(vote | class), with their weight as a pseudo-count of candidates.
# Rows are the negative and positive classes; columns are AGAINST, ABSTAIN and FOR.
PRIOR_POSITIVE_RATE = 0.3
PRIOR_VOTE_PROBABILITIES = np.array([[0.35, 0.60, 0.05], [0.02, 0.60, 0.38]])
PRIOR_WEIGHT = 50.0

MAX_ITERATIONS = 200
TOLERANCE = 1e-8
DESCENT_STEPS = 300
L2_PENALTY = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Generative model of labeling function votes.

    `share` is the positive class rate. `reliabilities` is P(vote | class), indexed by labeling function, class and vote.
    """

    share: float
    reliabilities: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on vote patterns weighted by `counts`.

        Patterns where every function abstains are unlabeled and ignored. Unanimous patterns anchor the two classes,
        which could otherwise end up representing two labeling functions that rarely overlap.
        """
        one_hot_votes = votes[:, :, None] == [AGAINST, ABSTAIN, FOR]
        has_negative_vote, _, has_positive_vote = one_hot_votes.any(axis=1).T
        counts = counts * (has_negative_vote | has_positive_vote)
        model = cls(
            PRIOR_POSITIVE_RATE,
            np.tile(PRIOR_VOTE_PROBABILITIES, (votes.shape[1], 1, 1)),
        )
        for _ in range(MAX_ITERATIONS):
            positive_probs = np.where(has_negative_vote, model.posterior(votes), 1.0)
            weights = np.array([1 - positive_probs, positive_probs]) * counts
            vote_counts = (
                np.einsum("tr,rlv->ltv", weights, one_hot_votes)
                + PRIOR_WEIGHT * PRIOR_VOTE_PROBABILITIES
            )
            positive_rate = (weights[1].sum() + PRIOR_WEIGHT * PRIOR_POSITIVE_RATE) / (
                counts.sum() + PRIOR_WEIGHT
            )
            previous_model = model
            model = cls(
                positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if (
                np.abs(model.reliabilities - previous_model.reliabilities).max()
                < TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(positive | votes) for candidates with at least one vote, or 0 if none of the votes is positive."""
        neg_likelihood, pos_likelihood = (
            self.reliabilities[np.arange(votes.shape[1]), :, votes - AGAINST]
            .prod(axis=1)
            .T
        )
        return (
            (votes == FOR).any(axis=1)
            * self.share
            * pos_likelihood
            / (self.share * pos_likelihood + (1 - self.share) * neg_likelihood)
        )


class Example(NamedTuple):
    """A sparse training example with `value` at each index in `buckets`, a soft label `target` and a sample `weight`."""

    buckets: Sequence[int]
    target: float
    weight: float
    value: float = 1.0


def fit_logistic(
    examples: Sequence[Example], width: int, intercept: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression on sparse features with a fixed intercept; return `width` coefficients.

    Accelerated gradient steps are divided by a per-coefficient curvature bound, so there is no learning rate to tune.
    """
    weights = lookahead = np.zeros(width)
    if not examples:
        return weights
    bucket_lists, *numeric_fields = zip(*examples)
    (targets, sample_weights, values), lengths = np.array(
        numeric_fields, float
    ), np.array(list(map(len, bucket_lists)))
    row_indices = np.repeat(np.arange(len(bucket_lists)), lengths)
    buckets = np.fromiter(chain(*bucket_lists), np.int64)
    curvature = (
        np.bincount(
            buckets, (sample_weights * values**2 * lengths / 4)[row_indices], width
        )
        + L2_PENALTY
    )
    for step in range(DESCENT_STEPS):
        logits = intercept + values * np.bincount(
            row_indices, lookahead[buckets], len(bucket_lists)
        )
        errors = sample_weights * values * ((1 + np.tanh(logits / 2)) / 2 - targets)
        new_weights = (
            lookahead
            - (
                np.bincount(buckets, errors[row_indices], width)
                + L2_PENALTY * lookahead
            )
            / curvature
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
