"""Logistic regression on a bounded sample held in memory."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, prior: np.ndarray | None = None, strength: float = 1.0) -> np.ndarray:
    """Weights, the intercept last, by Newton steps.

    ``prior`` holds the weights that hold where the sample says nothing, and
    ``strength`` how firmly. The intercept is free. ``y`` may be fractions.
    """
    x = np.column_stack([x, np.ones(len(x))])
    prior = np.zeros(x.shape[1]) if prior is None else prior
    pull = np.full(x.shape[1], strength)
    pull[-1] = 1e-3
    w = prior.astype(float).copy()
    for _ in range(30):
        p = predict(w, x[:, :-1])
        slope = x.T @ (p - y) + pull * (w - prior)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
