"""A linear-chain conditional random field with two labels, for long streams of items.

Every item has a few indicator features; its score for label 1 is the sum of their weights.
Sequences stand one after another in flat arrays, and the forward-backward recursions run over
many stretches of the stream at once, so that millions of items take a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Feature weights, transition scores (from, to) and the score of starting in label 1."""

    weights: np.ndarray
    transitions: np.ndarray
    start: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[features].sum(axis=1), -30, 30)

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every item, given its whole sequence."""
        if not len(features):
            return np.zeros(0)
        own = np.exp(self.scores(features))
        ahead, behind = self._ratios(own, starts)
        odds = ahead * behind / own
        return odds / (1 + odds)

    def _ratios(self, own: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label 1 against label 0, given the items up to each one, and from each one on."""
        moves = np.exp(self.transitions)
        ends = np.append(starts[1:], True)
        ahead = _recursion(own, starts, moves, np.exp(self.start))
        behind = _recursion(own[::-1], ends[::-1], moves.T, 1.0)[::-1]
        return ahead, behind


def _recursion(own: np.ndarray, starts: np.ndarray, moves: np.ndarray, first: float) -> np.ndarray:
    """Ratio of the two labels' forward sums at every item.

    The stream is cut into rows of equal length that advance together.  A row begins with
    what the row before it ended with; rows repeat until these values no longer change.
    """
    n = len(own)
    steps = int(min(512, max(16, (n / 8) ** 0.5)))
    rows = -(-n // steps)
    own = np.append(own, np.ones(rows * steps - n)).reshape(rows, steps).T.copy()
    fresh = np.append(starts, np.ones(rows * steps - n, bool)).reshape(rows, steps).T.copy()
    out = np.empty((steps, rows))
    entry = np.ones(rows)
    while True:
        ratio = entry
        for t in range(steps):
            ratio = (moves[0, 1] + moves[1, 1] * ratio) / (moves[0, 0] + moves[1, 0] * ratio)
            ratio = out[t] = own[t] * np.where(fresh[t], first, ratio)
        following = np.append(1.0, out[-1][:-1])
        if np.allclose(following, entry, rtol=1e-9, atol=0):
            return out.T.reshape(-1)[:n]
        entry = following


def fit(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, n_features: int,
        rounds: int = 150, rate: float = 0.2, decay: float = 1e-4,
        weight: np.ndarray | None = None) -> Chain:
    """Fit a chain to labelled sequences by gradient ascent on their likelihood.

    ``weight`` counts an item more or less.  Without items, the chain knows nothing and gives
    every label the same probability.
    """
    chain = Chain(np.zeros(n_features), np.zeros((2, 2)), 0.0)
    n = len(features)
    if not n:
        return chain
    weight = np.ones(n) if weight is None else weight
    total = weight.sum()
    linked = np.flatnonzero(~starts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[linked - 1], labels[linked]), weight[linked])
    values = np.zeros(n_features + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        own = np.exp(chain.scores(features))
        ahead, behind = chain._ratios(own, starts)
        odds = ahead * behind / own
        miss = weight * (labels - odds / (1 + odds))
        pairs = np.exp(chain.transitions)[:, :, None] * np.stack([
            np.stack([np.ones(len(linked)), behind[linked]]),
            np.stack([ahead[linked - 1], ahead[linked - 1] * behind[linked]])])
        pairs = pairs / pairs.sum(axis=(0, 1)) * weight[linked]
        slope = np.concatenate([
            np.bincount(features.ravel(), np.repeat(miss, features.shape[1]), n_features),
            (seen - pairs.sum(axis=2)).ravel(), [miss[starts].sum()]]) / total - decay * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        chain = Chain(values[:n_features], values[n_features:-1].reshape(2, 2), values[-1])
    return chain


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from document values to their labels."""
    slope, base = 1.0, 0.0
    if len(set(labels.tolist())) < 2:
        return slope, base
    inputs = np.column_stack([values, np.ones(len(values))])
    weights = np.array([slope, base])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slopes = inputs.T @ (labels - chance) - 0.1 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slopes), -2, 2)
    return max(float(weights[0]), 1e-3), float(weights[1])


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))
