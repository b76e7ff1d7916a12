"""Forward-backward sums of a two-state linear chain, over many sequences at once.

All sequences of a block form one long chain; the first step of each sequence
has equal rows, which makes it independent of what stands before it.  The chain
is cut into about sqrt(n) rows of about sqrt(n) steps.  Products of the 2x2 step
matrices are built for all rows together, then the rows' totals are passed on
from row to row.
"""

from __future__ import annotations

import math

import numpy as np

#: Step weights: [from clean to clean, clean to marked, marked to clean, marked to marked].
Steps = list[np.ndarray]


def step_weights(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, start: float) -> Steps:
    """Weights of each token's step.  ``scores``: log-odds of marked from the token itself;
    ``moves``: log weights [clean-marked, marked-clean, marked-marked] against clean-clean."""
    odds = np.exp(np.clip(scores, -30, 30))
    e = np.exp(moves)
    begin = math.exp(start) * odds
    return [
        np.ones_like(odds),
        np.where(first, begin, e[0] * odds),
        np.where(first, 1.0, e[1]),
        np.where(first, begin, e[2] * odds),
    ]


def _pass_along(steps: Steps) -> np.ndarray:
    """Share of the marked state after each step, for a row vector that starts as (1, 1)."""
    n = len(steps[0])
    width = max(1, math.isqrt(n))
    rows = -(-n // width)
    pad = rows * width - n
    a, b, c, d = (np.concatenate([s, np.full(pad, v)]).reshape(rows, width).T.copy() for s, v in zip(steps, (1.0, 0.0, 0.0, 1.0)))
    for k in range(1, width):
        p, q, r, s = a[k - 1], b[k - 1], c[k - 1], d[k - 1]
        na, nb, nc, nd = p * a[k] + q * c[k], p * b[k] + q * d[k], r * a[k] + s * c[k], r * b[k] + s * d[k]
        scale = 1.0 / (na + nb + nc + nd)
        a[k], b[k], c[k], d[k] = na * scale, nb * scale, nc * scale, nd * scale
    x, y = np.ones(rows), np.ones(rows)
    for row, (p, q, r, s) in enumerate(zip(a[-1].tolist(), b[-1].tolist(), c[-1].tolist(), d[-1].tolist())):
        if row + 1 < rows:
            u, v = x[row] * p + y[row] * r, x[row] * q + y[row] * s
            x[row + 1], y[row + 1] = u / (u + v), v / (u + v)
    clean, marked = x * a + y * c, x * b + y * d
    return (marked / (clean + marked)).T.reshape(-1)[:n]


def marginals(steps: Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: the probability of the marked state, and the forward and backward shares of it."""
    if not len(steps[0]):
        return (np.zeros(0),) * 3
    forward = _pass_along(steps)
    a, b, c, d = (s[::-1] for s in steps)
    backward = np.append(_pass_along([a, c, b, d])[::-1][1:], 0.5)
    both = forward * backward
    return both / (both + (1 - forward) * (1 - backward)), forward, backward
