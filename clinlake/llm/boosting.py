"""Small gradient-boosted trees with monotonic constraints, stored as flat node arrays.

Trees are fitted to a bounded, in-memory sample by histogram splits on the logistic loss.
The fitted model is plain numpy arrays, small enough to travel with every task, and scores
a batch of rows in all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Node arrays of all trees: column t of each array is tree t, children follow at 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        tree = np.arange(self.feature.shape[1])
        node = np.zeros((len(rows), len(tree)), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[at, self.feature[node, tree]] > self.threshold[node, tree]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[node, tree].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit 0/1 ``labels``. ``monotonic`` holds -1, 0 or 1 per feature: the score may only fall, do anything, or only rise with it."""
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    mean = np.clip(labels.mean() if len(labels) else 1.0, 1e-4, 1 - 1e-4)
    base = float(np.log(mean / (1 - mean)))
    nodes = 2 ** (depth + 1) - 1
    model = Trees(np.zeros((nodes, trees), np.int64), np.full((nodes, trees), np.inf), np.zeros((nodes, trees)), base, depth)
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        todo = [(0, np.arange(len(rows)), -np.inf, np.inf)]
        while todo:
            node, own, low, high = todo.pop()
            value = float(np.clip(slope[own].sum() / (curve[own].sum() + ridge), low, high))
            split = _best_split(binned[own], slope[own], curve[own], monotonic, low, high, ridge) if 2 * node + 2 < nodes else None
            if split is None:
                # A node without a split hands all its rows and its value down the left side.
                while node < nodes:
                    model.value[node, t] = rate * value
                    node = 2 * node + 1
                total[own] += rate * value
                continue
            feature, cut, middle = split
            model.feature[node, t], model.threshold[node, t] = feature, cuts[feature][cut]
            right = binned[own, feature] > cut
            sign = monotonic[feature]
            left_bounds = (low, middle) if sign > 0 else (middle, high) if sign < 0 else (low, high)
            right_bounds = (middle, high) if sign > 0 else (low, middle) if sign < 0 else (low, high)
            todo += [(2 * node + 1, own[~right], *left_bounds), (2 * node + 2, own[right], *right_bounds)]
    return model


def _best_split(binned, slope, curve, monotonic, low, high, ridge) -> tuple[int, int, float] | None:
    """(feature, last bin on the left, value between both sides) of the split that gains most, if any gains."""
    best, most = None, 1e-6
    for feature, sign in enumerate(monotonic):
        g = np.bincount(binned[:, feature], slope, BINS).cumsum()
        h = np.bincount(binned[:, feature], curve, BINS).cumsum()
        left = np.clip(g / (h + ridge), low, high)
        right = np.clip((g[-1] - g) / (h[-1] - h + ridge), low, high)
        gain = left * g - left**2 * (h + ridge) / 2 + right * (g[-1] - g) - right**2 * (h[-1] - h + ridge) / 2
        whole = np.clip(g[-1] / (h[-1] + ridge), low, high)
        gain -= whole * g[-1] - whole**2 * (h[-1] + ridge) / 2
        allowed = (h > 1e-3) & (h[-1] - h > 1e-3) & (sign * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)[:-1]
        cut = int(gain.argmax())
        if gain[cut] > most:
            best, most = (feature, cut, float(left[cut] + right[cut]) / 2), gain[cut]
    return best
