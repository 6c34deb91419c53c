"""Gradient-boosted regression trees for short series, small enough to fit inside a task.

One weekly series has a few hundred rows at most.  Fitting it as a distributed job costs a job for every level of every
tree; fitted in a task, thousands of series can be forecast side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

TREES, DEPTH, RATE, SHARE, SEED = 120, 3, 0.04, 0.9, 42


def _grow(x: np.ndarray, y: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (feature, threshold, left, right); a leaf is the mean of its targets."""
    if depth == 0 or len(y) < 2:
        return float(y.mean())
    order = np.argsort(x, axis=0, kind="stable")
    values, sums = np.take_along_axis(x, order, 0), np.cumsum(y[order], axis=0)[:-1]
    left = np.arange(1, len(y))[:, None]
    gain = sums ** 2 / left + (y.sum() - sums) ** 2 / (len(y) - left)
    gain[values[1:] == values[:-1]] = -np.inf  # equal values cannot be parted
    row, feature = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[row, feature] <= y.sum() ** 2 / len(y) * (1 + 1e-12):
        return float(y.mean())
    threshold = (values[row, feature] + values[row + 1, feature]) / 2
    low = x[:, feature] <= threshold
    if low.all() or not low.any():  # the two values are neighbouring floats
        return float(y.mean())
    return int(feature), float(threshold), _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


def _value(tree: tuple | float, row: Sequence[float]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


class BoostedTrees:
    """Squared-error boosting; the same rows always give the same trees."""

    def __init__(self, x: Sequence[Sequence[float]], y: Sequence[float]) -> None:
        x, y = np.asarray(x, float), np.asarray(y, float)
        rng = np.random.default_rng(SEED)
        self.start, self.trees = float(y.mean()), []
        fitted = np.full(len(y), self.start)
        for _ in range(TREES):
            rows = np.sort(rng.permutation(len(y))[:max(1, int(SHARE * len(y)))])
            tree = _grow(x[rows], (y - fitted)[rows], DEPTH)
            fitted += RATE * np.array([_value(tree, row) for row in x.tolist()])
            self.trees.append(tree)

    def predict(self, row: Sequence[float]) -> float:
        return self.start + RATE * sum(_value(tree, row) for tree in self.trees)
