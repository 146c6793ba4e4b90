"""Weak supervision: fit models to labeler votes without ground-truth labels.

Both models are fitted on distinct rows and their counts, so the input size depends on the number of labelers and
features rather than on the size of the corpus.
"""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: float = 0.85,
    prior_votes: float = 50.0,
) -> np.ndarray:
    """Estimate each labeler's accuracy on the votes it casts, by expectation-maximisation (Dawid and Skene 1979).

    ``votes`` has one column per labeler: 1 for positive, -1 for negative and 0 for abstain. Labelers are assumed to
    make independent errors and to be no worse than random. Estimates are smoothed with ``prior_votes`` pseudo-counts
    at accuracy ``prior``, so a labeler that rarely overlaps with others stays close to the prior.
    """
    reliabilities = np.full(votes.shape[1], prior)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ np.where(
            votes > 0, positive_probs, (votes < 0) * (1 - positive_probs)
        )
        updated = (
            (expected_correct + prior * prior_votes)
            / (counts @ (votes != 0) + prior_votes)
        ).clip(0.5, 0.99)
        reliabilities, max_delta = updated, np.abs(updated - reliabilities).max()
        if max_delta < _TOLERANCE:
            break
    return reliabilities


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's posterior probability of being positive, assuming a uniform class prior."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the soft labels in ``targets``.

    Each step uses a fixed bound on the Hessian (Böhning and Lindsay 1988), so it cannot overshoot.
    """
    inverse_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + penalty * np.eye(features.shape[1])
    )
    weights = np.zeros(features.shape[1])
    for _ in range(5 * _MAX_ITERATIONS):
        step = inverse_bound @ (
            features.T @ (counts * (targets - sigmoid(features @ weights)))
            - penalty * weights
        )
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
