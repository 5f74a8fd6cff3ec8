"""Calibrated logistic regression on hashed features, for bounded training samples."""

from __future__ import annotations

import numpy as np

SLOTS = 1 << 18


def character_grams(data: bytes, sizes: tuple[int, ...]) -> np.ndarray:
    """Slots of all byte sequences of the given sizes in ``data``, repeats included."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    found, code = [], codes
    for n in range(2, max(sizes) + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
        if n in sizes:
            found.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46))
    return np.concatenate(found)


class HashedLogistic:
    """Probability that an example is positive, from the mean weight of its features.

    A fifth of the examples is held back for the two calibration terms. With ``folds``, for small samples, every
    example takes a turn at that and the weights are then fitted on all. Without examples of both kinds every
    probability is the share of positive ones (0.5 if there are none at all).
    """

    def __init__(self, features: list[np.ndarray], positive: list[bool], rounds: int = 150, folds: int = 0):
        target = np.array(positive, float)
        self.weights, self.scale, self.shift = np.zeros(SLOTS, np.float32), 1.0, 0.0
        share = (target.sum() + 0.5) / (len(target) + 1)
        if len(set(positive)) < 2:
            self.shift = float(np.log(share / (1 - share)))
            return
        turn = np.random.default_rng(0).permutation(len(target)) % (folds or 5)
        raw = np.zeros(len(target))
        for fold in range(folds or 1):
            self._fit([f for f, t in zip(features, turn) if t != fold], target[turn != fold], rounds)
            for i in np.flatnonzero(turn == fold):
                raw[i] = self.raw(features[i])
        if folds:
            self._fit(features, target, rounds)
        used = turn < (folds or 1)
        self._calibrate(raw[used], target[used])

    def _fit(self, features: list[np.ndarray], target: np.ndarray, rounds: int) -> None:
        pairs = [np.unique(f, return_counts=True) for f in features]
        slots = np.concatenate([p[0] for p in pairs]).astype(np.int64)
        values = np.concatenate([p[1] / max(len(f), 1) for p, f in zip(pairs, features)])
        rows = np.repeat(np.arange(len(features)), [len(p[0]) for p in pairs])
        used, slots = np.unique(slots, return_inverse=True)
        weights, first, second = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
        balance = np.where(target > 0, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9)) / len(target)
        for i in range(1, rounds + 1):
            raw = np.bincount(rows, values * weights[slots], len(features))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target) * balance
            slope = np.bincount(slots, values * error[rows], len(used)) + 1e-9 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            weights -= 0.5 * (first / (1 - 0.9 ** i)) / (np.sqrt(second / (1 - 0.99 ** i)) + 1e-8)
        self.weights[:] = 0
        self.weights[used] = weights

    def _calibrate(self, raw: np.ndarray, target: np.ndarray) -> None:
        """Platt scaling with smoothed targets, by Newton's method."""
        ones = target.sum()
        goal = np.where(target > 0, (ones + 1) / (ones + 2), 1 / (len(target) - ones + 2))
        columns, terms = np.stack([raw / (raw.std() + 1e-9), np.ones(len(raw))], 1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(columns @ terms, -30, 30)))
            curve = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
            terms -= np.linalg.solve(curve, columns.T @ (p - goal) + 1e-3 * terms)
        self.scale, self.shift = float(terms[0] / (raw.std() + 1e-9)), float(terms[1])

    def raw(self, features: np.ndarray) -> float:
        return float(self.weights[features].mean(dtype=np.float64)) if len(features) else 0.0

    def probability(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.raw(features) + self.shift, -30, 30))))
