"""Weights of a model ensemble that minimise its squared error."""

from __future__ import annotations

import numpy as np


def simplex_weights(products: np.ndarray, tolerance: float = 1e-6, max_steps: int = 200_000) -> np.ndarray:
    """Non-negative weights w with sum 1 that minimise w' P w.

    ``products`` holds the mean product of the errors of each pair of members, so
    w' P w is the mean squared error of the weighted ensemble. Each step moves
    weight from the worst member in use to the best one, by the amount that lowers
    the error most. It stops once the error is provably within ``tolerance``
    (relative) of the smallest possible.
    """
    w = np.zeros(len(products))
    w[int(np.argmin(np.diag(products)))] = 1.0
    for _ in range(max_steps):
        slope = products @ w
        error = float(w @ slope)
        best = int(np.argmin(slope))
        if 2.0 * (error - slope[best]) <= tolerance * error:
            break
        worst = int(np.argmax(np.where(w > 0, slope, -np.inf)))
        curve = products[best, best] + products[worst, worst] - 2.0 * products[best, worst]
        gain = slope[worst] - slope[best]
        step = w[worst] if curve * w[worst] <= gain else gain / curve
        w[best] += step
        w[worst] = max(w[worst] - step, 0.0)
    return w / w.sum()
