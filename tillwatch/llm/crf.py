"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

A label sequence scores ``features @ weights`` for each positive element, minus ``switch_cost`` for each pair
of adjacent elements with different labels. With two labels, a message is a scalar: the score margin of
positive over negative. Sequences are concatenated, delimited by offsets, and processed in lockstep.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.fitting import minimize, sigmoid


def _iter_step_indices(offsets: np.ndarray, direction: int) -> Iterator[np.ndarray]:
    """Yield the indices of each sequence's second element, third and so on; from the end for direction -1."""
    indices = offsets[:-1] if direction > 0 else offsets[1:] - 1
    remaining = np.diff(offsets)
    while (is_active := remaining > 1).any():
        indices = indices[is_active] + direction
        remaining = remaining[is_active] - 1
        yield indices


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    switch_cost: float

    def _leads(
        self, scores: np.ndarray, offsets: np.ndarray, direction: int, combine: np.ufunc
    ) -> np.ndarray:
        """Compute each element's margin by message passing in one direction, merging paths with ``combine``."""
        margins = scores.astype(float)
        cost = self.switch_cost
        for indices in _iter_step_indices(offsets, direction):
            prev_margins = margins[indices - direction]
            margins[indices] += combine(prev_margins, -cost) - combine(
                prev_margins - cost, 0
            )
        return margins

    def decode(
        self, features: np.ndarray, offsets: np.ndarray, bias: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties resolve to the negative label."""
        margins = self._leads(features @ self.weights + bias, offsets, 1, np.maximum)
        labels = margins > 0
        for indices in _iter_step_indices(offsets, -1):
            labels[indices] = margins[indices] > np.where(
                labels[indices + 1], -self.switch_cost, self.switch_cost
            )
        return labels

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights and switch cost."""
        scores = features @ self.weights
        cost = self.switch_cost
        forward = self._leads(scores, offsets, 1, np.logaddexp)
        backward = self._leads(scores, offsets, -1, np.logaddexp)
        has_next = ~np.isin(np.arange(len(scores)) + 1, offsets)
        left = np.flatnonzero(has_next)
        num_switches = np.count_nonzero(labels[left] != labels[left + 1])

        left_margins = forward[left]
        right_margins = backward[left + 1]
        p_switch = sigmoid(
            np.logaddexp(left_margins, right_margins)
            - cost
            - np.logaddexp(left_margins + right_margins, 0)
        )
        p_positive = sigmoid(forward + backward - scores)
        log_partition = np.logaddexp(forward - cost * has_next, 0).sum()
        gradient = np.append(
            (p_positive - labels) @ features, num_switches - p_switch.sum()
        )
        return log_partition - scores[labels].sum() + cost * num_switches, gradient

    def refit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "ChainModel":
        """Return the MAP estimate for labelled sequences, under a unit Gaussian prior centred on this model."""
        prior_mean = np.append(self.weights, self.switch_cost)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = ChainModel(params[:-1], params[-1]).loss(
                features, offsets, labels
            )
            return (
                nll + np.square(params - prior_mean).sum() / 2,
                gradient + params - prior_mean,
            )

        fitted_params = minimize(objective, prior_mean)
        return ChainModel(fitted_params[:-1], float(fitted_params[-1]))
