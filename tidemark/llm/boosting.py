"""Gradient-boosted trees for a yes-no label, small enough to send to every task.

Fitting works on one bounded numpy matrix; all trees lie one after the other in
flat node arrays, so that a batch is scored by a few array lookups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees.  A leaf is its own child, so rows that reach one stay there."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of ``x``."""
        if not len(x):
            return np.zeros(0)
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.start + self.value[node].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...], n_trees: int = 40, depth: int = 3,
        rate: float = 0.2, bins: int = 64, least_weight: float = 1.0, ridge: float = 1.0) -> Trees:
    """Trees for labels ``y`` (0 or 1) by Newton steps on the logistic loss.

    ``monotone`` gives each feature 1 (the score never falls as it grows), -1 (never
    rises) or 0.  A split against its feature's direction is not taken, and the leaves
    on either side stay on their side of the split's middle, so whole trees keep it.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    total = np.full(len(y), start)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[rows].sum(), hess[rows].sum()
        at = len(nodes)
        value = float(np.clip(g / (h + ridge), low, high))
        nodes.append([0, np.inf, at, at, value * rate])
        best = (1e-6, 0, 0, 0.0)
        for f, e in enumerate(edges if level else []):
            gl = np.cumsum(np.bincount(binned[rows, f], grad[rows], len(e) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, f], hess[rows], len(e) + 1))[:-1]
            wl, wr = gl / (hl + ridge), (g - gl) / (h - hl + ridge)
            gain = gl * wl + (g - gl) * wr - g * g / (h + ridge)
            gain[(hl < least_weight) | (h - hl < least_weight) | (monotone[f] * (wr - wl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                b = int(gain.argmax())
                best = (float(gain[b]), f, b, float((np.clip(wl[b], low, high) + np.clip(wr[b], low, high)) / 2))
        if best[0] > 1e-6:
            _, f, b, middle = best
            goes_left = binned[rows, f] <= b
            left_low, left_high, right_low, right_high = low, high, low, high
            if monotone[f] > 0:
                left_high = right_low = middle
            elif monotone[f] < 0:
                left_low = right_high = middle
            left = grow(rows[goes_left], grad, hess, level - 1, left_low, left_high)
            right = grow(rows[~goes_left], grad, hess, level - 1, right_low, right_high)
            nodes[at] = [f, edges[f][b], left, right, 0.0]
        else:
            total[rows] += value * rate
        return at

    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), depth, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes).T
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, start)
