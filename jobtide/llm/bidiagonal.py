"""Principal directions of a triangular factor by way of a bidiagonal matrix.

Householder reflections turn R into a bidiagonal B.  The differential qd
algorithm with shifts finds the squared singular values of B to high relative
accuracy, since it never subtracts quantities that are nearly equal by other
means than the shift.  A factorisation of B'B - s twisted where its pivot is
smallest then gives the singular vector that belongs to s.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
NEAR = 1e-3  # values this close, relatively, may have vectors that need to be made orthogonal


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B with R = U B V', and V."""
    a = np.array(r, dtype=float)
    size = len(a)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if not np.any(x[1:]):
            return None
        w = x / length
        w[0] += np.copysign(1.0, w[0])
        return w / np.linalg.norm(w)

    for k in range(size):
        w = reflector(a[k:, k])
        if w is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        w = reflector(a[k, k + 1:]) if k + 2 < size else None
        if w is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One differential qd step; the smallest pivot is negative if the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = smallest = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        smallest = min(smallest, d)
    new_q[-1] = d
    return new_q, new_e, smallest


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)) or 1.0
    parts = [((diagonal / scale) ** 2, (upper / scale) ** 2, 0.0)]
    found = []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS ** 2 * (q[1:] + moved))
            if len(small):  # what lies after the last negligible link is a problem of its own
                cut = small[-1] + 1
                if cut < len(q) - 1:
                    parts.append((q[cut:], e[cut:], moved))
                else:
                    found.append(moved + q[-1])
                q, e = q[:cut], e[:cut - 1]
                continue
            # a guess from the last two rows; where it is too large, a smaller one or none
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) if half else 0.0
            for trial in (shift * (1 - 4 * EPS), shift * 0.75, shift * 0.25, 0.0):
                new_q, new_e, smallest = _shifted(q, e, trial)
                if smallest >= 0 or not trial:
                    break
            q, e, moved = np.maximum(new_q, 0.0), np.maximum(new_e, 0.0), moved + trial
        found.extend(moved + q)
    return np.sort(found)[::-1] * scale ** 2


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of B'B - value, and the pivot of each twist."""
    size = len(diagonal)
    tiny = np.finfo(float).tiny ** 0.5
    down, up = np.zeros(size), np.zeros(size)  # z[i] = -down[i] z[i+1] above the twist, -up[i] z[i-1] below it
    s, p = np.empty(size), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        pivot = s[i] + diagonal[i] ** 2 or tiny
        down[i] = diagonal[i] * upper[i] / pivot
        s[i + 1] = upper[i] ** 2 * (s[i] / pivot if diagonal[i] else 1.0) - value
    p[-1] = diagonal[-1] ** 2 - value
    for i in range(size - 2, -1, -1):
        pivot = upper[i] ** 2 + p[i + 1] or tiny
        up[i + 1] = diagonal[i] * upper[i] / pivot
        p[i] = diagonal[i] ** 2 * (p[i + 1] / pivot if upper[i] else 1.0) - value
    return down, up, s + p + value


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for its squared singular ``values``, as columns."""
    size = len(diagonal)
    found = np.zeros((size, len(values)))
    for j, value in enumerate(values):
        down, up, pivots = _twisted(diagonal, upper, value)
        near = found[:, :j][:, np.abs(values[:j] - value) <= NEAR * value + 8 * EPS * values[0]]
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist + 1, size):
                z[i] = -up[i] * z[i - 1]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            left = np.linalg.norm(z)
            if left > 0.1:  # else this twist gives a vector that is already there
                found[:, j] = z / left
                break
    return found


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of R with their right vectors, and all values."""
    diagonal, upper, v = bidiagonalised(r)
    values = squared_singular_values(diagonal, upper)
    return values, v @ singular_vectors(diagonal, upper, values[:most])
