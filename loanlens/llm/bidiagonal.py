"""Singular values and right singular vectors of a small matrix by its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The differential qd
algorithm with shifts (dqds) then finds the squared singular values to high
relative accuracy, small ones included, and twisted factorisations give the
vector of each value directly.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Couplings below this share, in squares, of their neighbours are zero.
NEGLIGIBLE = (10 * EPS) ** 2
TINY = 1e-280
#: Vectors of values closer than this share are made orthogonal to each other.
CLOSE = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and the reflections P from the right of U' matrix P, for a square matrix."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            w = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ w, w)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One qd transform.  Also a lower bound of the values left, and whether the shift was small enough."""
    new_q, new_e, inverse = [], [], 0.0
    d = q[0] - shift
    for place, coupling in enumerate(e):
        if d < 0:
            return q, e, 0.0, False
        pivot = d + coupling
        ratio = q[place + 1] / max(pivot, TINY)
        inverse += 1 / max(d, TINY)
        new_q.append(pivot)
        new_e.append(coupling * ratio)
        d = d * ratio - shift
    if d < 0:
        return q, e, 0.0, False
    new_q.append(d)
    return new_q, new_e, 1 / (inverse + 1 / max(d, TINY)), True


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found = []
    parts = [([float(x) for x in (diagonal / scale) ** 2], [float(x) for x in (above / scale) ** 2], 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        shift = 0.0
        while q:
            cut = next((place for place in reversed(range(len(e)))
                        if e[place] <= NEGLIGIBLE * max(shifted, min(q[place], q[place + 1]), TINY)), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            # The bound never passes the smallest value left, but for rounding.
            shift *= 1 - 100 * EPS
            q, e, bound, valid = _dqds_step(q, e, shift)
            shifted += shift if valid else 0.0
            shift = bound
    return np.sort(found)[::-1] * scale ** 2


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Vectors of B'B for ``value``, the best conditioned twist first."""
    size = len(diagonal)
    d = np.maximum(diagonal ** 2, TINY)
    lower = above * np.copysign(1, diagonal[:-1]) / np.sqrt(d[:-1])
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.zeros(size), np.zeros(size)

    def pivot(x: float) -> float:
        return x if abs(x) > TINY else TINY

    s[0] = -value
    for i in range(size - 1):
        down[i] = d[i] * lower[i] / pivot(s[i] + d[i])
        s[i + 1] = down[i] * lower[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in reversed(range(size - 1)):
        ratio = d[i] / pivot(d[i] * lower[i] ** 2 + p[i + 1])
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        length = np.linalg.norm(z)
        if np.isfinite(length):
            yield z / length


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, and their right vectors as columns.

    Values that are zero up to rounding are left out.
    """
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(matrix) * EPS) ** 2 * values.max(initial=0)][:count]
    vectors: list[np.ndarray] = []
    for place, value in enumerate(values):
        close = [vectors[other] for other in range(place) if values[other] - value <= CLOSE * values[other]]
        for z in _twisted_vectors(diagonal, above, value):
            rest = z
            for _ in range(2):
                for other in close:
                    rest = rest - (rest @ other) * other
            if np.linalg.norm(rest) > 0.1:
                break
        vectors.append(rest / np.linalg.norm(rest))
    return values, right @ np.array(vectors).T.reshape(len(matrix), len(values))
