"""Gradient-boosted trees on histograms, for two classes.

Features are cut into bins once.  Every tree grows level by level to a fixed
depth: sums of gradients per node, feature and bin give the best cut of each
node.  Trees are stored as flat arrays, so scoring walks all rows down a tree
at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Per tree: the feature and limit of each inner node, and the value of each leaf."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48,
        rate: float = 0.15, penalty: float = 2.0) -> Trees:
    """Fit trees to rows of numbers and labels of 0 and 1."""
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if n else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    share = (labels.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    total = np.full(n, start)
    inner, every = (1 << depth) - 1, np.arange(n)
    found = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        cuts = np.full(inner, bins)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape, size = (count, width, bins), count * width * bins
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), size).reshape(shape).cumsum(axis=2)
                    for v in (gradient, weight))
            rest_g, rest_h = g[..., -1:] - g, h[..., -1:] - h
            gain = g ** 2 / (h + penalty) + rest_g ** 2 / (rest_h + penalty) - g[..., -1:] ** 2 / (h[..., -1:] + penalty)
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            found[0][t, first:first + count] = feature
            found[1][t, first:first + count] = edges[feature, cut]
            cuts[first:first + count] = cut
            node = 2 * node + 1 + (binned[every, found[0][t, node]] > cuts[node])
        leaf = node - inner
        found[2][t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        total += found[2][t, leaf]
    return Trees(start, *found)
