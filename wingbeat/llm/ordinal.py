"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the sum of the active features'
weights. The weights are shared across all thresholds, which are increasing by construction.
"""

from __future__ import annotations

import numpy as np

from wingbeat.llm.optimize import minimize

# Keeps thresholds finite when a grade is missing from the training sample.
_THRESHOLD_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and ``k``. Each row sums to its expected grade."""
    return sigmoid(scores[:, None] - thresholds)


class NegativeLogLikelihood:
    """L2-regularized negative log-likelihood of ``grades``, given features as sparse COO indices.

    The parameter vector holds the weights, the first threshold, and the log gaps between thresholds.
    """

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        n_columns: int,
        grades: np.ndarray,
        penalty: float,
    ) -> None:
        self._rows = rows
        self._columns = columns
        self._grades = grades
        self._n_columns = n_columns
        self._n_thresholds = int(grades.max(initial=1))
        sizes = [n_columns, self._n_thresholds]
        self._penalties = np.repeat([penalty, _THRESHOLD_PENALTY], sizes)

    def fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and thresholds that minimize the regularized loss."""
        return self._unpack(minimize(self, np.zeros(len(self._penalties))))

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = self._unpack(parameters)
        grades = self._grades
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(self._rows, weights[self._columns], len(grades))
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Express sigmoid(upper) - sigmoid(lower) as three factors to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()

        grad_upper = -sigmoid(-upper) - (1 - gap_factor) / gap_factor
        grad_lower = sigmoid(lower) + (1 - gap_factor) / gap_factor
        grad_weights = np.bincount(
            self._columns, -(grad_upper + grad_lower)[self._rows], self._n_columns
        )
        grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints))
        grad_cutpoints += np.bincount(grades + 1, grad_upper, len(cutpoints))
        grad_suffix_sums = grad_cutpoints[-2:0:-1].cumsum()[::-1]
        grad_threshold_params = grad_suffix_sums * np.append(1, np.diff(thresholds))
        grad_penalty = self._penalties * parameters
        return (
            loss + grad_penalty @ parameters / 2,
            np.append(grad_weights, grad_threshold_params) + grad_penalty,
        )

    def _unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [self._n_columns, self._n_columns + 1]
        )
        return weights, np.append(first_threshold, np.exp(log_gaps)).cumsum()
