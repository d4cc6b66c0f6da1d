"""Gradient-boosted trees in numpy: monotone constraints, flat arrays for scoring.

Training takes a bounded sample in memory.  A fitted model is a handful of
arrays with one entry per tree node, so scoring a batch walks all trees of all
rows at once, one level per step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Forest(NamedTuple):
    """All trees' nodes in one array each; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def _best_split(codes, grad, hess, bounds, monotone, ridge, least):
    """Best (gain, feature, bin, left value, right value) of one node, or None."""
    best = None
    low, high = bounds
    total_g, total_h = grad.sum(), hess.sum()
    clip = lambda g, h: np.clip(-g / (h + ridge), low, high)
    score = lambda g, h, w: -(g * w + 0.5 * (h + ridge) * w * w)
    whole = score(total_g, total_h, clip(total_g, total_h))
    for j in range(codes.shape[1]):
        g = np.cumsum(np.bincount(codes[:, j], grad, BINS))[:-1]
        h = np.cumsum(np.bincount(codes[:, j], hess, BINS))[:-1]
        left, right = clip(g, h), clip(total_g - g, total_h - h)
        gain = score(g, h, left) + score(total_g - g, total_h - h, right) - whole
        allowed = (h >= least) & (total_h - h >= least) & (monotone[j] * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        k = int(np.argmax(gain))
        if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
            best = (gain[k], j, k, left[k], right[k])
    return best


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    rounds: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    ridge: float = 1.0,
    least: float = 2.0,
) -> Forest:
    """Fit logistic boosted trees; ``monotone[j]`` is 1, -1 or 0 (free) for feature ``j``.

    A split on a constrained feature must order its children the allowed way,
    and the midpoint bounds everything below them, so the constraint holds for
    the whole model.  With one class only, the model is its constant share.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    roots, feature, threshold, left, right, value = [], [], [], [], [], []

    def leaf(w: float) -> int:
        feature.append(0), threshold.append(0.0), value.append(rate * w)
        left.append(len(left)), right.append(len(right))
        return len(value) - 1

    for _ in range(rounds if 0 < y.mean() < 1 else 0):
        p = 1 / (1 + np.exp(-score))
        grad, hess = p - y, p * (1 - p)
        roots.append(leaf(0.0))
        at = np.full(len(y), roots[-1])
        level = [(roots[-1], np.arange(len(y)), (-4.0, 4.0))]
        for _ in range(depth):
            below = []
            for node, rows, bounds in level:
                found = _best_split(codes[rows], grad[rows], hess[rows], bounds, monotone, ridge, least)
                if found is None:
                    continue
                _, j, k, w_left, w_right = found
                feature[node], threshold[node] = j, edges[j][k]
                left[node], right[node] = leaf(w_left), leaf(w_right)
                middle = (w_left + w_right) / 2
                halves = [(bounds[0], middle), (middle, bounds[1])][:: monotone[j] or 1]
                goes_left = codes[rows, j] <= k
                for side, child in enumerate((left[node], right[node])):
                    own = rows[goes_left == (side == 0)]
                    at[own] = child
                    below.append((child, own, halves[side] if monotone[j] else bounds))
            level = below
        score += np.asarray(value)[at]
    roots, feature, left, right = (np.array(a, dtype=int) for a in (roots, feature, left, right))
    return Forest(roots, feature, np.array(threshold), left, right, np.array(value), base, depth)
