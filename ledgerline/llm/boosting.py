"""Gradient-boosted trees for a yes/no label, with monotonic constraints, as flat numpy arrays.

Training is meant for a bounded sample that fits one machine; scoring runs wherever the rows are.
Features are cut into at most 64 bins at their quantiles. A constraint of +1 (-1) on a feature
keeps the prediction from falling (rising) as the feature grows: a split on it must order its two
leaf values, and each side's later leaves stay on their side of the midpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """All nodes of all trees; a leaf is its own child, so every row takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, least: int = 20) -> Trees:
    """Fit to rows ``x`` with labels ``y``; with one label only, or no rows, the result is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], 1)
        score = np.full(len(y), start)

        def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
            g, h = gradient[rows], weight[rows]
            own = len(nodes)
            value = float(np.clip(g.sum() / (h.sum() + 1), low, high))
            nodes.append([0, np.inf, own, own, value * rate])
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f in range(x.shape[1] if level < depth and len(rows) >= 2 * least else 0):
                size = len(cuts[f]) + 1
                gs, hs, ns = (np.cumsum(np.bincount(binned[rows, f], w, size))[:-1] for w in (g, h, None))
                a = np.clip(gs / (hs + 1), low, high)
                b = np.clip((g.sum() - gs) / (h.sum() - hs + 1), low, high)
                gain = gs * a - (hs + 1) * a**2 / 2 + (g.sum() - gs) * b - (h.sum() - hs + 1) * b**2 / 2
                gain -= g.sum() * value - (h.sum() + 1) * value**2 / 2
                gain[(ns < least) | (len(rows) - ns < least) | (monotone[f] * (b - a) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, a[k], b[k])
            if best[0] > 1e-6:
                _, f, k, a, b = best
                middle, goes = (a + b) / 2, binned[rows, f] <= k
                sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(monotone[f])]
                nodes[own][:2] = [f, cuts[f][k]]
                nodes[own][2] = grow(rows[goes], level + 1, *sides[0])
                nodes[own][3] = grow(rows[~goes], level + 1, *sides[1])
            return own

        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
            flat = np.array(nodes)
            one = Trees(np.array(roots[-1:]), *(flat[:, i].astype(int) if i != 1 and i != 4 else flat[:, i] for i in range(5)), depth, 0.0)
            p = np.clip(one.predict(x), 1e-12, 1 - 1e-12)
            score += np.log(p / (1 - p))
    flat = np.array(nodes).reshape(-1, 5)
    return Trees(np.array(roots, int), *(flat[:, i].astype(int) if i != 1 and i != 4 else flat[:, i] for i in range(5)), depth, start)
