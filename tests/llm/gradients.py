"""Check a model's analytic gradient against finite differences."""

from __future__ import annotations

import numpy as np

from wingbeat.llm.optimize import Objective


def assert_gradient_matches_numerical(
    objective: Objective, point: np.ndarray, step: float = 1e-6
) -> None:
    numerical_gradient = [
        (objective(point + delta)[0] - objective(point - delta)[0]) / (2 * step)
        for delta in step * np.eye(len(point))
    ]
    np.testing.assert_allclose(objective(point)[1], numerical_gradient, atol=1e-5)
