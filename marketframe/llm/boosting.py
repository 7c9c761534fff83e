"""Gradient-boosted trees for small tables of numbers, with a calibrated threshold."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TREES, DEPTH, RATE, BINS, LEAF, SMOOTH = 40, 3, 0.3, 32, 10, 5.0


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: node k splits into 2k + 1 and 2k + 2, and the last level holds the scores."""

    base: float
    feature: list[np.ndarray] = field(default_factory=list)
    cut: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)
    thresholds: dict[float, float] = field(default_factory=dict)

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            total += leaf[_leaf(x, feature, cut)]
        return 1 / (1 + np.exp(-total))

    def select(self, x: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Which rows reach the threshold of their class, the first feature."""
        return probability >= np.array([self.thresholds.get(k, np.inf) for k in x[:, 0].tolist()])


def _leaf(x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
    return node - len(feature)


def _best_split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """Feature and cut with the largest gain; an infinite cut sends all rows left."""
    best, out = 1e-6, (0, np.inf)
    for f, edges in enumerate(cuts):
        place = np.searchsorted(edges, x[:, f])
        g, h, n = (np.cumsum(np.bincount(place, w, len(edges) + 1)) for w in (slope, bend, None))
        ok = (n >= LEAF) & (n[-1] - n >= LEAF)
        gain = g ** 2 / (h + SMOOTH) + (g[-1] - g) ** 2 / (h[-1] - h + SMOOTH) - g[-1] ** 2 / (h[-1] + SMOOTH)
        gain = np.where(ok, gain, 0)[:-1]
        if len(gain) and gain.max() > best:
            best, out = gain.max(), (f, edges[gain.argmax()])
    return out


def fit(x: np.ndarray, y: np.ndarray, held: np.ndarray, precision: float) -> BoostedTrees:
    """Fit on the rows that are not ``held`` out and set the thresholds on those that are.

    The first feature is a row's class. Each class has its own threshold, the
    least one from which on at least ``precision`` of its held-out rows are
    positive; without any such, nothing of the class is selected.
    """
    all_x, all_y, x, y = x, y, x[~held], y[~held]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    if not len(x):
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in range(x.shape[1])]
    total = np.full(len(x), model.base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, cut = np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for k in range(len(feature)):
            own = np.flatnonzero(node == k)
            feature[k], cut[k] = _best_split(x[own], slope[own], bend[own], cuts)
            node[own] = 2 * k + 1 + (x[own, feature[k]] > cut[k])
        node -= len(feature)
        leaf = RATE * np.bincount(node, slope, 2 ** DEPTH) / (np.bincount(node, bend, 2 ** DEPTH) + SMOOTH)
        total += leaf[node]
        model.feature.append(feature)
        model.cut.append(cut)
        model.leaf.append(leaf)
    p, y, kind = model.probability(all_x[held]), all_y[held], all_x[held, 0]
    for k in np.unique(kind).tolist():
        order = np.flatnonzero(kind == k)
        order = order[np.argsort(-p[order], kind="stable")]
        right = np.cumsum(y[order]) / np.arange(2, len(order) + 2)  # as if one more were wrong
        ends = np.append(p[order][1:] < p[order][:-1], True)  # rows with one score are selected together
        if (fine := np.flatnonzero(ends & (right >= precision))).size:
            model.thresholds[k] = float(p[order][fine[-1]])
    return model
