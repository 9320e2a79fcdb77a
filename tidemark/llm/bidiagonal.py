"""Singular values and right singular vectors of a small matrix by way of its bidiagonal form."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues that differ by a smaller share than this form a cluster.
CLUSTER = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which ``x - 2 v (v . x)`` is zero after its first entry."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, V) with ``r = U B V'`` for a square matrix ``r``, by Householder reflections."""
    b, n = r.astype(float), len(r)
    v = np.eye(n)
    for k in range(n):
        h = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(h, h @ b[k:, k:])
        if k < n - 2:
            h = _reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd transform with a shift; None if the shift is beyond the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, greatest first, each to high relative accuracy.

    Shifted qd transforms (dqds) on the squares: the last value settles, is taken
    off, and the rest goes on. Shifts are only ever added up, never cancelled.
    """
    done, open_ = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while open_:
        q, e, total = open_.pop()
        share = 1.0
        while len(q) > 1:
            small = [k for k, off in enumerate(e) if off <= EPS ** 2 * (total + q[k]) or off <= EPS ** 2 * (total + q[k + 1])]
            if small:
                cut = small[-1] + 1
                open_.append((q[:cut], e[:cut - 1], total))
                q, e = q[cut:], e[cut:]
                continue
            # The smaller eigenvalue of the last two rows is an upper bound, and soon a close one.
            a, b, c = q[-2], e[-1], q[-1]
            half = (a + b + c) / 2
            bound = a * c / (half + np.sqrt(max(half * half - a * c, 0.0))) if half else 0.0
            step = _dqds(q, e, share * bound) if share > 1e-3 else _dqds(q, e, 0.0)
            if step is None:
                share /= 4
                continue
            total += share * bound if share > 1e-3 else 0.0
            (q, e), share = step, 1 - (1 - share) / 4 if share < 1 else 1.0
        done.append(q[0] + total)
    return np.sort(done)[::-1]


class _Twisted:
    """``L D L' - value`` factored from both ends towards the row where it is closest to singular."""

    def __init__(self, d: np.ndarray, l: np.ndarray, value: float):
        n = len(d)
        value *= 1 + 4 * EPS  # beside an eigenvalue that is exact, or pivots vanish
        tiny = EPS * max(d.max(), value) * EPS
        down, up, lower, upper = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
        s, p = np.empty(n), np.empty(n)
        s[0], p[-1] = -value, d[-1] - value
        for k in range(n - 1):
            down[k] = s[k] + d[k] or tiny
            lower[k] = d[k] * l[k] / down[k]
            s[k + 1] = lower[k] * l[k] * s[k] - value
        for k in range(n - 2, -1, -1):
            up[k + 1] = d[k] * l[k] ** 2 + p[k + 1] or tiny
            upper[k] = l[k] * d[k] / up[k + 1]
            p[k] = p[k + 1] * d[k] / up[k + 1] - value
        gamma = s + p + value
        self.at = int(np.argmin(np.abs(gamma)))
        self.pivots = np.concatenate([down[:self.at], [gamma[self.at] or tiny], up[self.at + 1:]])
        self.lower, self.upper = lower, upper

    def vector(self, z: np.ndarray | None = None) -> np.ndarray:
        """The null vector of the factors, or the solution for the right side ``z``; of length 1."""
        n, at = len(self.pivots), self.at
        if z is None:
            z = np.zeros(n)
            z[at] = 1.0
        else:
            z = z.copy()
            for k in range(at):
                z[k + 1] -= self.lower[k] * z[k]
            for k in range(n - 1, at, -1):
                z[k - 1] -= self.upper[k - 1] * z[k]
            z /= self.pivots
        for k in range(at - 1, -1, -1):
            z[k] -= self.lower[k] * z[k + 1]
        for k in range(at, n - 1):
            z[k + 1] -= self.upper[k] * z[k]
        return z / np.linalg.norm(z)


def right_singular_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray, count: int) -> np.ndarray:
    """Right singular vectors (as columns) of a bidiagonal matrix for its ``count`` greatest singular values.

    Each comes from a twisted factorisation. Within a cluster of close values, inverse
    iteration keeps a vector orthogonal to those before it.
    """
    floor = EPS * np.sqrt(squares[0])
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)  # zeros stand for rounding errors
    d, l = diagonal ** 2, upper / diagonal[:-1]
    found, start = [], np.random.default_rng(0)
    for k in range(count):
        twisted = _Twisted(d, l, squares[k])
        z = twisted.vector()
        near = np.array([found[j] for j in range(k) if squares[j] - squares[k] <= CLUSTER * squares[j]])
        if len(near):
            z = start.standard_normal(len(d))
            for _ in range(4):
                z = twisted.vector(z - near.T @ (near @ z))
            z -= near.T @ (near @ z)
            z -= near.T @ (near @ z)
        found.append(z / np.linalg.norm(z))
    return np.array(found).reshape(count, len(d)).T
