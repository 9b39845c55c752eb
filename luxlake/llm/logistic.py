"""A small logistic regression that is fitted on the driver and applied to arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> Logistic:
        """Newton's method with a ridge penalty; the last weight is the intercept."""
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-9, np.zeros(x.shape[1] + 1))
        z = model._scaled(x)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -30, 30)))
            curve = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(z.shape[1])
            model.weights = model.weights + np.linalg.solve(curve, z.T @ (y - p) - ridge * model.weights)
        return model

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._scaled(x) @ self.weights, -30, 30)))

    def calibrate(self, x: np.ndarray, y: np.ndarray, threshold: float) -> None:
        """Shift the scores so that ``threshold`` is where the F1 measure on ``x, y`` is greatest."""
        logit = self._scaled(x) @ self.weights
        order = np.argsort(-logit, kind="stable")
        hits = np.cumsum(y[order] == 1)
        f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(int((y == 1).sum()), 1))
        cut = int(f1.argmax())
        edge = logit[order[cut]]
        below = logit[order[cut + 1]] if cut + 1 < len(y) else edge - 1
        self.weights[-1] += np.log(threshold / (1 - threshold)) - (edge + below) / 2
