"""Gradient-boosted trees for yes/no labels with monotonic constraints, in numpy.

Trees are complete binary trees of one depth, stored as flat arrays: node ``i``
of a tree has the children ``2i + 1`` and ``2i + 2``.  Scoring moves all rows
down one level at a time with array look-ups.

A feature with constraint -1 can only lower the score as it grows: a split
that would raise it is refused, and both sides of an accepted split are
bounded by the middle of their values in all further splits.
"""

from __future__ import annotations

import numpy as np

BINS = 64
DAMPING = 1.0


class BoostedTrees:
    def __init__(self, constraints: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2):
        self.constraints, self.depth, self.rate = np.array(constraints), depth, rate
        self.prior = 0.0
        self.feature = np.zeros((trees, 2**depth - 1), dtype=np.int64)
        self.threshold = np.full((trees, 2**depth - 1), np.inf)
        self.value = np.zeros((trees, 2**depth))

    def _leaf(self, tree: int, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        return node - (2**self.depth - 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of a (rows, features) array."""
        total = np.full(len(x), self.prior)
        for tree in range(len(self.value)):
            total += self.value[tree, self._leaf(tree, x)]
        return 1 / (1 + np.exp(-total))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # (BINS - 1, features)
        bins = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.prior = float(np.log(share / (1 - share)))
        total = np.full(len(x), self.prior)
        for tree in range(len(self.value)):
            p = 1 / (1 + np.exp(-total))
            self._grow(tree, bins, cuts, p - y, p * (1 - p))
            total += self.value[tree, self._leaf(tree, x)]
        return self

    def _grow(self, tree: int, bins: np.ndarray, cuts: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> None:
        features = bins.shape[1]
        node = np.zeros(len(bins), dtype=np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(self.depth):
            width = 2**level
            slot = (node[:, None] * features + np.arange(features)) * BINS + bins
            sums = [
                np.bincount(slot.ravel(), np.repeat(w, features), width * features * BINS).reshape(width, features, BINS)
                for w in (slope, curve)
            ]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            right = [s.sum(axis=2, keepdims=True) - part for s, part in zip(sums, left)]
            value = [np.clip(-g / (h + DAMPING), low[:, None, None], high[:, None, None]) for g, h in (left, right)]
            # the loss that a side saves with its value
            gain = sum(-(g * v + 0.5 * (h + DAMPING) * v * v) for (g, h), v in zip((left, right), value))
            wrong_way = self.constraints[None, :, None] * (value[1] - value[0]) < 0
            gain = np.where(wrong_way | (left[1] < 1) | (right[1] < 1), -np.inf, gain).reshape(width, -1)
            best = gain.argmax(axis=1)
            splits = np.isfinite(gain[np.arange(width), best])
            feature, cut = np.divmod(best, BINS - 1)
            first = width - 1
            self.feature[tree, first : first + width] = feature
            self.threshold[tree, first : first + width] = np.where(splits, cuts[cut, feature], np.inf)
            middle = sum(v[np.arange(width), feature, cut] for v in value) / 2
            way = np.where(splits, self.constraints[feature], 0)
            low = np.stack([np.where(way < 0, middle, low), np.where(way > 0, middle, low)], axis=1).ravel()
            high = np.stack([np.where(way > 0, middle, high), np.where(way < 0, middle, high)], axis=1).ravel()
            node = 2 * node + (splits[node] & (bins[np.arange(len(bins)), feature[node]] > cut[node]))
        sums = [np.bincount(node, w, 2**self.depth) for w in (slope, curve)]
        self.value[tree] = self.rate * np.clip(-sums[0] / (sums[1] + DAMPING), low, high)
