"""Gradient-boosted trees for a few dense features, trained on a bounded sample."""

from __future__ import annotations

import numpy as np

from tickflow.llm.linear import probability


class BoostedTrees:
    """Logistic loss, trees of fixed depth, splits at quantiles of the features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 1.0, cuts: int = 16):
        self.trees, self.depth, self.rate, self.least, self.cuts = trees, depth, rate, least, cuts
        self.start, self.grown = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        borders = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in x.T]
        score = np.full(len(x), self.start)
        for _ in range(self.trees):
            p = probability(score)
            tree = self._grow(x, p - y, p * (1 - p), np.arange(len(x)), borders, self.depth)
            self.grown.append(tree)
            score += self._values(tree, x)
        return self

    def _grow(self, x, slope, curve, rows, borders, depth) -> tuple | float:
        """A leaf's value, or (feature, border, tree up to it, tree above it)."""
        own, weight = slope[rows].sum(), curve[rows].sum() + self.least
        best = (1e-6, None, None)
        for feature in range(x.shape[1] if depth else 0):
            low = x[rows, feature][:, None] <= borders[feature]
            a, b = slope[rows] @ low, curve[rows] @ low + self.least
            gain = a * a / b + (own - a) ** 2 / (weight - b + 2 * self.least) - own * own / weight
            gain[low.all(axis=0)] = 0
            if gain.max() > best[0]:
                best = (gain.max(), feature, borders[feature][gain.argmax()])
        if best[1] is None:
            return float(-self.rate * own / weight)
        low = x[rows, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x, slope, curve, rows[low], borders, depth - 1),
                self._grow(x, slope, curve, rows[~low], borders, depth - 1))

    def _values(self, tree: tuple | float, x: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(x), tree)
        feature, border, low, high = tree
        return np.where(x[:, feature] <= border, self._values(low, x), self._values(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return probability(self.start + sum(self._values(tree, x) for tree in self.grown))
