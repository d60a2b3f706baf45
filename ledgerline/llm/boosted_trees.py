"""Small gradient-boosted classification trees in numpy, with monotonic constraints.

For models of a few dozen numeric features fitted on a bounded sample. All trees lie in flat node
arrays, so a block of rows is scored with a few array operations per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees. Node k has the children 2k+1 and 2k+2; the last level holds values."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        total = np.full(len(rows), self.base)
        at_row, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit(
    rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, least: int = 8
) -> Trees:
    """Fit trees to 0/1 ``labels``.

    ``direction`` has +1 for features whose growth may only raise the score, -1 for those whose growth
    may only lower it, and 0 for free ones. Splits against the direction are refused, and each side
    of an allowed split is held beyond the middle of the two values, so deeper splits keep to it.
    """
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)])
    inner = (1 << depth) - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    score = np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        parts = {0: (np.arange(len(rows)), -np.inf, np.inf)}
        for node in range(inner):
            here, low, high = parts.pop(node)
            found = _split(binned, here, slope, bend, cuts, direction, low, high, least)
            if found is None:
                # Every row goes left, so both leaves below stand for this node.
                parts[2 * node + 1], parts[2 * node + 2] = (here, low, high), (here[:0], low, high)
                continue
            feature, cut, middle = found
            model.feature[t, node], model.threshold[t, node] = feature, cuts[feature][cut]
            left = binned[here, feature] <= cut
            sides = [(low, high), (low, high)]
            if direction[feature] > 0:
                sides = [(low, middle), (middle, high)]
            elif direction[feature] < 0:
                sides = [(middle, high), (low, middle)]
            parts[2 * node + 1], parts[2 * node + 2] = (here[left], *sides[0]), (here[~left], *sides[1])
        for node, (here, low, high) in parts.items():
            value = rate * np.clip(_weight(slope[here].sum(), bend[here].sum()), low, high) if len(here) else 0.0
            model.value[t, node - inner] = value
            score[here] += value
    return model


def _weight(slope, bend):
    return slope / (bend + 1.0)


def _split(binned, here, slope, bend, cuts, direction, low, high, least):
    """Feature, bin and middle value of the best allowed split of the rows ``here``."""
    best, found = 1e-6, None
    total_slope, total_bend = slope[here].sum(), bend[here].sum()
    for feature, cut in enumerate(cuts):
        if not len(cut) or len(here) < 2 * least:
            continue
        bin_of = binned[here, feature]
        sums = [np.cumsum(np.bincount(bin_of, w, len(cut) + 1))[:-1] for w in (slope[here], bend[here], None)]
        left, right = _weight(sums[0], sums[1]), _weight(total_slope - sums[0], total_bend - sums[1])
        left, right = np.clip(left, low, high), np.clip(right, low, high)
        gain = sums[0] ** 2 / (sums[1] + 1) + (total_slope - sums[0]) ** 2 / (total_bend - sums[1] + 1) - total_slope**2 / (total_bend + 1)
        allowed = (sums[2] >= least) & (len(here) - sums[2] >= least) & (direction[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        k = int(gain.argmax())
        if gain[k] > best:
            best, found = gain[k], (feature, k, (left[k] + right[k]) / 2)
    return found
