"""A linear-chain conditional random field with two states, over many sequences at once.

Sequences lie one after the other in flat arrays. Forward and backward messages
are products of 2 x 2 matrices; these are taken along the rows of a square and
then across its rows, so the steps in Python grow with the root of the length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _scan(m: np.ndarray) -> np.ndarray:
    """``v[t] = v[t-1] @ m[t]``, scaled to sum 1, from a uniform start; ``m`` has the shape (n, 2, 2)."""
    n = len(m)
    rows = max(1, int((4 * n) ** 0.5))
    width = -(-n // rows)
    square = np.tile(np.eye(2).reshape(4, 1), (1, rows * width))
    square[:, :n] = m.reshape(n, 4).T
    square = np.ascontiguousarray(square.reshape(4, rows, width).transpose(2, 0, 1))  # place in the row, cell, row
    for c in range(1, width):
        a, b = square[c - 1], square[c]
        new = a[[0, 0, 2, 2]] * b[[0, 1, 0, 1]] + a[[1, 1, 3, 3]] * b[[2, 3, 2, 3]]
        np.divide(new, new.sum(0), out=b)
    carry, (a, b) = np.empty((2, rows)), (0.5, 0.5)
    for r, (p, q, s, t) in enumerate(square[-1].T.tolist()):
        carry[:, r] = a, b
        a, b = a * p + b * s, a * q + b * t
        a, b = a / (a + b), b / (a + b)
    v = (carry[0] * square[:, :2].transpose(1, 0, 2) + carry[1] * square[:, 2:].transpose(1, 0, 2)).transpose(2, 1, 0).reshape(-1, 2)[:n]
    return v / v.sum(1, keepdims=True)


@dataclass
class Chain:
    """Weights of the features for state 1, and log weights of the four state changes."""

    weights: np.ndarray
    moves: np.ndarray

    def _matrices(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        odds = np.clip(x @ self.weights, -30, 30)
        state = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
        moves = np.where(first[:, None, None], 1.0, np.exp(self.moves))
        return moves * state[:, None] + 1e-300

    def messages(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        m = self._matrices(x, first)
        back = np.concatenate([np.eye(2)[None], m[:0:-1].transpose(0, 2, 1)])
        return m, _scan(m), _scan(back)[::-1]

    def marginals(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 at each place; ``first`` marks where sequences begin."""
        if not len(x):
            return np.zeros(0)
        _, a, b = self.messages(x, first)
        both = a * b
        return both[:, 1] / both.sum(1)


def train(x: np.ndarray, first: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2, decay: float = 1e-4) -> Chain:
    """Fit a chain to labelled sequences by gradient steps on their likelihood."""
    chain = Chain(np.zeros(x.shape[1]), np.zeros((2, 2)))
    inner = ~first
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][inner[1:]], y[1:][inner[1:]]), 1)
    parameters, mean, square = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        m, a, b = chain.messages(x, first)
        both = a * b
        slope = x.T @ (y - both[:, 1] / both.sum(1))
        pairs = a[:-1, :, None] * m[1:] * b[1:, None]
        pairs = (pairs / pairs.sum((1, 2), keepdims=True))[inner[1:]].sum(0)
        gradient = np.concatenate([slope, (seen - pairs).ravel()]) / len(x) - decay * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        chain = Chain(parameters[:-4], parameters[-4:].reshape(2, 2))
    return chain


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps; ``x`` has its own column of ones."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def share_shift(sample: np.ndarray, share: float) -> float:
    """What to add to a logistic regression's constant when class 1 has another share in general than in the sample."""
    odds = [np.log((p + 1e-3) / (1 - p + 1e-3)) for p in (share, sample.mean())]
    return float(odds[0] - odds[1])
