"""Histogram gradient-boosted trees for a yes-or-no label, in NumPy.

Trees are complete and stored as flat arrays, node i having the children
2i + 1 and 2i + 2, so a batch of rows goes down all levels of a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # go right if the feature is above
    leaves: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost ``trees`` trees on logistic loss. Without rows every score is 0.5; with one label only, near that label."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not n or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1) + np.arange(width) * bins
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for x in (slope, weight)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain = np.where((h >= least_weight) & (all_h - h >= least_weight), gain, 0).reshape(count, -1)
            best = gain.argmax(axis=1)
            for k in np.flatnonzero(gain.max(axis=1) > 1e-9):
                f, b = divmod(int(best[k]), bins)
                model.features[t, first + k], model.thresholds[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), model.features[t, node]] > model.thresholds[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, weight))
        model.leaves[t] = rate * g / (h + ridge)
        total += model.leaves[t, node - inner]
    return model
