"""A linear-chain conditional random field (CRF) for binary sequence labeling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF that scores ``features @ weights`` per true label, minus ``switch_cost`` per label change."""

    weights: np.ndarray
    switch_cost: float

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely labels for each sequence delimited by ``bounds``. Ties resolve to false."""
        # With binary labels, the recurrence needs only one value per step: the score margin of the
        # best path ending in true over the best path ending in false.
        margins = (features @ self.weights).tolist()
        cost = self.switch_cost
        labels = [False] * len(margins)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for step in range(start + 1, end):
                margins[step] += max(margins[step - 1], -cost) - max(
                    0.0, margins[step - 1] - cost
                )
            transition_bias = 0.0
            for step in reversed(range(start, end)):
                labels[step] = margins[step] + transition_bias > 0
                transition_bias = cost if labels[step] else -cost
        return np.array(labels, np.bool_)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1e-5,
    num_steps: int = 300,
) -> LinearChainCRF:
    """Fit a CRF to equal-length sequences by maximizing the L2-regularized log-likelihood with Adam.

    ``features`` has shape (sequences, length, features) and ``labels`` has shape (sequences, length).
    """
    params, first_moment, second_moment = np.zeros((3, features.shape[2] + 1))
    for step in range(1, num_steps + 1):
        gradient = (
            likelihood_gradient(
                LinearChainCRF(params[:-1], params[-1]), features, labels
            )
            - l2_penalty * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        lr = 0.3 * (1 - step / (num_steps + 1))
        params = params + lr * (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return LinearChainCRF(params[:-1], float(params[-1]))


def likelihood_gradient(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean log-likelihood w.r.t. the weights and switch cost, using forward-backward."""
    scores = features @ model.weights
    cost = model.switch_cost

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -cost) - np.logaddexp(0, log_odds - cost)

    # Log-odds of a true label at each step, given the sequence prefix (forward) or suffix (backward).
    forward, backward = scores.copy(), scores.copy()
    for step in range(1, scores.shape[1]):
        forward[:, step] += compute_message(forward[:, step - 1])
        backward[:, -step - 1] += compute_message(backward[:, -step])

    left, right = forward[:, :-1], backward[:, 1:]
    switch_probs = _sigmoid(
        np.logaddexp(left, right) - cost - np.logaddexp(0, left + right)
    )
    residuals = labels - _sigmoid(forward + backward - scores)
    is_switch = labels[:, 1:] != labels[:, :-1]
    return (
        np.r_[np.tensordot(residuals, features, 2), (switch_probs - is_switch).sum()]
        / labels.size
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
