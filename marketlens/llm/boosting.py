"""Gradient-boosted trees for two classes, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: a split per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Natural log of the odds of class 1 for every row."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 5, rate: float = 0.2, bins: int = 32, penalty: float = 2.0
) -> BoostedTrees:
    """Fit trees to the logistic loss, one Newton step each, with splits at feature quantiles."""
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    codes = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    column = np.arange(width) * bins + codes
    inner, score = 2**depth - 1, np.zeros(n)
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + column).ravel()
            sums = [
                np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                for v in (slope, curve)
            ]
            (g, h), (left_g, left_h) = ([s[:, :, part] for s in sums] for part in (slice(-1, None), slice(-1)))
            gain = left_g**2 / (left_h + penalty) + (g - left_g) ** 2 / (h - left_h + penalty) - g**2 / (h + penalty)
            best = gain.reshape(count, -1).argmax(axis=1)
            worth = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            model.feature[t, first : first + count] = best // (bins - 1)
            model.threshold[t, first : first + count] = np.where(worth, cuts[best // (bins - 1), best % (bins - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t][node]] > model.threshold[t][node])
        leaf = node - inner
        totals = [np.bincount(leaf, v, inner + 1) for v in (slope, curve)]
        model.leaf[t] = rate * totals[0] / (totals[1] + penalty)
        score += model.leaf[t][leaf]
    return model
