"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1.

Sequences are passed concatenated: a feature matrix with one row per element, plus their lengths.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from sensorlake.llm.arrays import counts_to_offsets


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for label 1 and ``transitions[a, b]`` scoring a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its full sequence."""
        return self.forward_backward(features, lengths)[0]

    def forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute the marginals, expected transition counts and log partition function."""
        scores = features @ self.weights
        lengths = lengths[lengths > 0]
        offsets = counts_to_offsets(lengths)
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        forward, log_scale = _pass_messages(
            scores, self.transitions, first_indices, lengths, 1
        )
        backward, _ = _pass_messages(
            scores, self.transitions.T, last_indices, lengths, -1
        )

        left_indices = np.delete(np.arange(len(scores)), last_indices)
        labels = np.arange(2)
        pairwise = (
            self.transitions + forward[left_indices, None, None] * labels[:, None]
        )
        pairwise = pairwise + backward[left_indices + 1, None, None] * labels
        pairwise = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
        pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
        marginals = np.exp(-np.logaddexp(0, scores - forward - backward))
        return (
            marginals,
            pairwise.sum(axis=0),
            log_scale + np.logaddexp(0, forward[last_indices]).sum(),
        )


def fit(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``. Empty input gives a zero model."""
    right_indices = np.delete(
        np.arange(len(labels)), counts_to_offsets(lengths[lengths > 0])[:-1]
    )
    observed_transitions = np.bincount(
        2 * labels[right_indices - 1] + labels[right_indices], minlength=4
    )
    observed = np.concatenate([labels @ features, observed_transitions])

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected_transitions, log_partition = build_model(
            parameters
        ).forward_backward(features, lengths)
        expected = np.concatenate([marginals @ features, expected_transitions.ravel()])
        loss = (
            log_partition
            - observed @ parameters
            + penalty / 2 * parameters @ parameters
        )
        return loss, expected - observed + penalty * parameters

    return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(len(observed))))


def _pass_messages(
    scores: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> tuple[np.ndarray, float]:
    """Run a forward or backward pass over all sequences; return label 1 log odds and log scale."""
    log_odds, log_scale = scores.copy(), 0.0
    for t in range(1, lengths.max(initial=0)):
        starts = starts[lengths > t]
        lengths = lengths[lengths > t]
        indices = starts + step * t
        messages = np.logaddexp(
            transitions[0], log_odds[indices - step, None] + transitions[1]
        )
        log_odds[indices] += messages[:, 1] - messages[:, 0]
        log_scale += messages[:, 0].sum()
    return log_odds, log_scale


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a strictly convex objective with L-BFGS.

    Stops when a step's predicted relative decrease falls below ``tolerance``.
    """
    value, gradient = objective(x)
    history = deque(maxlen=30)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (predicted_decrease := -gradient @ direction) > tolerance * (
            1 + abs(value)
        ):
            next_value, next_gradient = objective(x + direction)
            if next_value <= value - 1e-4 * predicted_decrease:
                break
            direction = direction / 4
        else:
            return x
        history.append((direction, next_gradient - gradient))
        x = x + direction
        value = next_value
        gradient = next_gradient
