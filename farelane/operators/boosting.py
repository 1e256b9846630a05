"""Boosted trees for a table that fits one task, the same trees as MLlib grows.

MLlib spreads one fit over the cluster and runs several jobs for each tree,
which pays for large tables. A backtest fits many models on a few hundred days
each; there it is quicker to give every task a whole fit. The trees here follow
MLlib's GBTClassifier with its standard settings (log loss, step size 0.1, 32
bins, variance as impurity), so both give the same probabilities.
"""

from __future__ import annotations

import math

import numpy as np

MAX_BINS = 32
STEP_SIZE = 0.1
_EPSILON = np.finfo(float).eps


def thresholds(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Values between which a feature may be split: all of them, or about equal weights apart."""
    distinct, place = np.unique(values + 0.0, return_inverse=True)
    middles = (distinct[:-1] + distinct[1:]) / 2.0
    if len(middles) < bins:
        return middles
    reached = np.cumsum(np.bincount(place, weights))
    stride = reached[-1] / bins
    chosen, target = [], stride
    for i, middle in enumerate(middles):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            chosen.append(middle)
            target += stride
    return np.array(chosen)


def _impurity(weight: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return (squares - total * total / weight) / weight


def tree_values(binned: np.ndarray, target: np.ndarray, weights: np.ndarray, bins: int, depth: int) -> np.ndarray:
    """Grow a regression tree on the first ``len(target)`` rows and return its value for every row."""
    n, features = len(target), binned.shape[1]
    sums = [np.repeat(x, features) for x in (np.ones(n), weights, weights * target, weights * target * target)]
    node = np.zeros(len(binned), np.int64)  # place among the nodes of this level; -1 in a finished leaf
    values = np.full(len(binned), np.sum(weights * target) / np.sum(weights))
    impurity = None
    for _ in range(depth):
        grown = node[:n] >= 0
        if not grown.any():
            break
        nodes = int(node.max()) + 1
        cells = ((node[:n, None] * features + np.arange(features)) * bins + binned[:n])[grown].ravel()
        inside = np.repeat(grown, features)
        stats = np.array([np.bincount(cells, s[inside], nodes * features * bins) for s in sums])
        left = np.cumsum(stats.reshape(4, nodes, features, bins), axis=3)
        whole, left = left[..., -1:], left[..., :-1]
        right = whole - left
        if impurity is None:
            impurity = _impurity(*(left + right)[1:, :, 0, 0])  # summed as MLlib does, to the last digit
        with np.errstate(divide="ignore", invalid="ignore"):
            sides = [_impurity(*left[1:]), _impurity(*right[1:])]
            gain = impurity[:, None, None] - left[1] / whole[1] * sides[0] - right[1] / whole[1] * sides[1]
        gain = np.where((left[0] > 0) & (right[0] > 0), gain, -np.inf).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        feature, cut = np.divmod(best, bins - 1)
        at = (np.arange(nodes), feature, cut)
        split = gain[at[0], best] > 0
        # Children 2i and 2i + 1 of node i; those that can't be divided further are finished.
        impurity = np.stack([side[at] for side in sides], axis=1).ravel()
        with np.errstate(divide="ignore", invalid="ignore"):
            means = np.stack([side[2][at] / side[1][at] for side in (left, right)], axis=1).ravel()
        alive = np.repeat(split, 2) & (np.abs(impurity) >= _EPSILON)
        rows = np.flatnonzero((node >= 0) & split[node])
        old = node[rows]
        child = 2 * old + (binned[rows, feature[old]] > cut[old])
        values[rows] = means[child]
        number = np.where(alive, np.cumsum(alive) - 1, -1)
        node[:] = -1
        node[rows] = number[child]
        impurity = impurity[alive]
    return values


def drop_probabilities(known: np.ndarray, labels: np.ndarray, weights: np.ndarray, asked: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """Probability of label 1 for the ``asked`` rows, from trees boosted on the ``known`` ones (labels 0 and 1)."""
    bins = min(MAX_BINS, len(known))
    rows = np.concatenate([known, asked])
    binned = np.stack([np.searchsorted(thresholds(known[:, f], weights, bins), rows[:, f]) for f in range(rows.shape[1])], axis=1)
    sign = 2.0 * labels - 1.0
    margin = tree_values(binned, sign, weights, bins, depth)
    for _ in range(trees - 1):
        # math.exp rounds as the JVM does; numpy's last digit differs and would decide between equally good splits.
        odds = np.array([math.exp(x) for x in 2.0 * sign * margin[: len(known)]])
        residual = 4.0 * sign / (1.0 + odds)
        margin = margin + STEP_SIZE * tree_values(binned, residual, weights, bins, depth)
    return 1.0 / (1.0 + np.exp(-2.0 * margin[len(known) :]))
