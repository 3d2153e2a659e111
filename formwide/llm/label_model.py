"""Weak supervision: learn from noisy votes instead of labels (Dawid and Skene, 1979; Ratner et al., 2016).

Both fitting functions take distinct patterns and their counts. The number of possible patterns depends on the
number of labelers and features, not on the corpus size.
"""

import numpy as np

# Prior accuracy of a labeler, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

# Clip reliabilities so that a labeler's votes are never inverted and it can always be outvoted.
RELIABILITY_RANGE = 0.55, 0.98

# Probability that a candidate is positive when every labeler abstains.
NO_VOTE_PROBABILITY = 0.05

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


def fit_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation. A vote is 1, -1, or 0 to abstain."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ np.select(
            [votes > 0, votes < 0], [posteriors, 1 - posteriors]
        )
        accuracies = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=_TOLERANCE):
            break
    return reliabilities


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each candidate is positive.

    Candidates with votes use a uniform prior, so a single vote gives no evidence about its labeler's reliability.
    """
    log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
    return np.where(votes.any(axis=1), _sigmoid(log_odds), NO_VOTE_PROBABILITY)


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - soft_labels)) + _L2_PENALTY * weights
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
