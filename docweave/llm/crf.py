"""A linear-chain conditional random field with two labels, for many sequences at once.

Sequences lie one after the other in flat arrays.  A step into the first token
of a sequence forgets what came before, so one pass over the whole array is
exact for each of them.  The pass is a product of 2 x 2 matrices, taken for
all stretches of the array side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRETCH = 256


def running_odds(m00: np.ndarray, m01: np.ndarray, m10: np.ndarray, m11: np.ndarray) -> np.ndarray:
    """Odds ``v[1] / v[0]`` after each step ``v = M v``, from the vector (1, 1)."""
    n = len(m00)
    across = max(1, -(-n // STRETCH))
    steps = []
    for m, rest in ((m00, 1.0), (m01, 0.0), (m10, 0.0), (m11, 1.0)):
        full = np.full(across * STRETCH, rest)
        full[:n] = m
        steps.append(np.ascontiguousarray(full.reshape(across, STRETCH).T))
    a, b, c, d = steps
    p, q, r, s = np.ones(across), np.zeros(across), np.zeros(across), np.ones(across)
    for t in range(STRETCH):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    before, now = np.empty(across), 1.0
    for i, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        before[i] = now
        now = (y + z * now) / max(w + x * now, 1e-300)
    odds = np.empty((STRETCH, across))
    for t in range(STRETCH):
        before = (c[t] + d[t] * before) / np.maximum(a[t] + b[t] * before, 1e-300)
        odds[t] = before
    return odds.T.reshape(-1)[:n]


@dataclass
class Chain:
    """Potentials of label pairs (``pairs[from, to]``) and of label 1 at the start of a sequence, as logarithms."""

    pairs: np.ndarray
    start: float

    def passes(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of label 1 at each token."""
        x, a = np.exp(np.clip(scores, -30, 30)), np.exp(self.pairs)
        forward = running_odds(np.where(first, 1.0, a[0, 0]), np.where(first, 1.0, a[1, 0]),
                               np.where(first, x * np.exp(self.start), x * a[0, 1]), np.where(first, x * np.exp(self.start), x * a[1, 1]))
        later, last = np.concatenate([x[1:], [1.0]])[::-1], np.concatenate([first[1:], [True]])[::-1]
        backward = running_odds(np.where(last, 1.0, a[0, 0]), np.where(last, 1.0, a[0, 1] * later),
                                np.where(last, 1.0, a[1, 0]), np.where(last, 1.0, a[1, 1] * later))[::-1]
        return forward, backward

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 at each token; ``first`` marks the first token of each sequence."""
        if not len(scores):
            return np.zeros(0)
        forward, backward = self.passes(scores, first)
        odds = forward * backward
        return odds / (1 + odds)

    def gradient(self, scores: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Gradient of the log-likelihood of ``labels`` by token scores, label pairs and start."""
        forward, backward = self.passes(scores, first)
        odds = forward * backward
        wrong = labels - odds / (1 + odds)
        inner = ~first[1:]
        r, b, x = forward[:-1][inner], backward[1:][inner], np.exp(np.clip(scores[1:][inner], -30, 30))
        a = np.exp(self.pairs)
        joint = np.array([np.full(len(r), a[0, 0]), a[0, 1] * x * b, a[1, 0] * r, a[1, 1] * r * x * b])
        expected = (joint / joint.sum(0)).sum(1).reshape(2, 2)
        seen = np.bincount((2 * labels[:-1] + labels[1:])[inner].astype(int), minlength=4).reshape(2, 2)
        return wrong, seen - expected, float(wrong[first].sum())
