"""Histogram gradient-boosted trees for binary labels, as flat numpy arrays.

Trees are complete binary trees of a fixed depth stored level by level, so all
rows of a batch walk a tree with ``depth`` vectorised steps.  A node that was
not split has an infinite threshold and sends every row left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold``: (trees, inner nodes); ``leaf``: (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of ``x``."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, *, rounds: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, min_weight: float = 2.0, ridge: float = 1.0,
) -> BoostedTrees:
    """Fit log-loss boosting on feature histograms.

    Without rows, or with one label only, the model is a constant: the smoothed
    share of label 1 (0.5 without rows).
    """
    x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if n == 0 or y.min() == y.max():
        return BoostedTrees(np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    margin = np.full(n, base)
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = node - first
            best = np.full(count, 1e-6)
            cut = np.full(count, bins)
            for f in range(width):
                slot = place * bins + binned[:, f]
                g = np.bincount(slot, grad, count * bins).reshape(count, bins)
                h = np.bincount(slot, hess, count * bins).reshape(count, bins)
                gl, hl = g.cumsum(1), h.cumsum(1)
                gt, ht = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
                gain[(hl < min_weight / 4) | (ht - hl < min_weight / 4)] = 0
                gain[:, len(edges[f]):] = 0  # no edge right of the last bin
                at = gain.argmax(1)
                better = gain[np.arange(count), at] > best
                for k in np.flatnonzero(better):
                    best[k], cut[k] = gain[k, at[k]], at[k]
                    feature[first + k], threshold[first + k] = f, edges[f][at[k]]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > cut[place])
        leaf_of = node - inner
        leaf = rate * np.bincount(leaf_of, grad, leaves) / (np.bincount(leaf_of, hess, leaves) + ridge)
        margin += leaf[leaf_of]
        features.append(feature)
        thresholds.append(threshold)
        values.append(leaf)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), base)


def fit_isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing map from score to label share.

    Returned as points for linear interpolation: the mean score and the label share of each
    pooled block, smoothed by one half row of either label.
    """
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []
    for s, y in zip(score[order], label[order], strict=True):
        blocks.append([y, 1.0, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    if not blocks:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    total, count, score_sum = np.array(blocks).T
    return score_sum / count, np.maximum.accumulate((total + 0.5 * total.sum() / count.sum()) / (count + 0.5))
