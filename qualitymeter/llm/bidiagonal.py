"""Singular values and directions of a small matrix by way of its bidiagonal form.

Householder reflections turn the matrix into an upper bidiagonal one. The differential
quotient-difference algorithm with shifts (dqds) finds all squared singular values to high
relative accuracy, since it only adds, multiplies and divides positive numbers. A twisted
factorisation then gives the direction of a value: two factorisations, one from either end,
meet where the remainder is smallest.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
# Values closer than this, relative to their size, are told apart around a nearer origin.
CLOSE = 1e-3
ORIGINS = 8


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``v``: ``matrix = u @ bidiagonal @ v.T``."""
    work, size = matrix.astype(float).copy(), matrix.shape[1]
    right = np.eye(size)
    for k in range(size):
        _reflect(work[k:, k:])
        if k + 1 < size:
            mirror = _reflect(work[k:, k + 1:].T)
            right[:, k + 1:] -= np.outer(right[:, k + 1:] @ mirror, mirror)
    return np.diagonal(work).copy(), np.diagonal(work, 1).copy(), right


def _reflect(block: np.ndarray) -> np.ndarray:
    """Clear the first column below its first entry; return the mirror's normal times sqrt(2)."""
    normal = block[:, 0].copy()
    normal[0] += math.copysign(float(np.linalg.norm(normal)), normal[0])
    length = float(np.linalg.norm(normal))
    if length > 0:
        normal *= math.sqrt(2) / length
        block -= np.outer(normal, normal @ block)
    return normal


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """All squared singular values of a bidiagonal matrix, highest first, by dqds."""
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, origin = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS ** 2 * (origin + q[-1]):
            found.append(origin + q.pop())
            del e[-1:]
            continue
        q, e, rests = _shifted(q, e, 0.0)
        if min(rests) > 0:
            # The lowest value lies between these two bounds.
            least = (1 - len(q) * EPS) / sum(1 / r for r in rests)
            for shift in (math.sqrt(least * min(rests)), least):
                if step := _shifted(q, e, shift):
                    q, e, _ = step
                    origin += shift
                    break
    return sorted(found, reverse=True)


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list, list, list] | None:
    """One dqds transformation: all values less ``shift``, or None if that is too much."""
    new_q, new_e, rests, rest = [], [], [], q[0] - shift
    for above, following in zip(e, q[1:]):
        if rest < 0:
            return None
        rests.append(rest)
        new_q.append(rest + above)
        ratio = following / new_q[-1] if above else 0.0
        new_e.append(above * ratio)
        rest = (rest * ratio if above else following) - shift
    return (new_q + [rest], new_e, rests + [rest]) if rest >= 0 else None


def directions(diagonal: np.ndarray, above: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest ``count`` squared singular values and their right directions, as columns."""
    size = len(diagonal)
    limit = size * EPS * np.minimum(np.abs(diagonal[:-1]), np.abs(diagonal[1:]))
    cuts = [0, *(np.flatnonzero(np.abs(above) <= limit) + 1).tolist(), size]
    values = [(value, block) for block in zip(cuts[:-1], cuts[1:])
              for value in squared_values(diagonal[block[0]:block[1]], above[block[0]:block[1] - 1])]
    values = sorted(values, reverse=True)[:count]
    columns = np.zeros((size, len(values)))
    for first, last in set(block for _, block in values):
        places = [i for i, (_, block) in enumerate(values) if block == (first, last)]
        a, b = diagonal[first:last], above[first:last - 1]
        columns[first:last, places] = _vectors(a ** 2, b ** 2, a[:-1] * b, [values[i][0] for i in places], ORIGINS)
    return np.array([value for value, _ in values]), columns


def _vectors(q: np.ndarray, e: np.ndarray, side: np.ndarray, values: list[float], origins: int) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix with pivots ``q`` and off-diagonal ``side``.

    ``e`` is ``side ** 2 / q``. Values that lie close together are found again around an
    origin beside them, where they differ clearly.
    """
    found, at = [], 0
    while at < len(values):
        end = at + 1
        while end < len(values) and abs(values[end - 1] - values[end]) < CLOSE * abs(values[end - 1]):
            end += 1
        group = values[at:end]
        if len(group) == 1 or not origins:
            found += [_twisted(q, e, side, value) for value in group]
        else:
            room = len(q) * EPS * abs(group[0])
            origin = group[0] + 2 * room
            pivots, _ = _from_top(q, e, origin)
            with np.errstate(all="ignore"):
                nearer = side ** 2 / pivots[:-1]
            near = [_refined(pivots, nearer, value - origin, room, len(q) - 1 - i)
                    for i, value in enumerate(group, _above(pivots, nearer, group[0] - origin + 2 * room))]
            found += list(_vectors(pivots, nearer, side, near, origins - 1).T)
        at = end
    return np.stack(found, axis=1)


def _from_top(q: np.ndarray, e: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """Pivots of the matrix less ``value``, and the part of each beyond ``q``."""
    pivots, rests, rest = [], [], -value
    for pivot, above in zip(q.tolist(), [*e.tolist(), 0.0]):
        rests.append(rest)
        pivots.append(rest + pivot or EPS ** 2 * (abs(value) or 1.0))
        rest = above * rest / pivots[-1] - value
    return np.array(pivots), np.array(rests)


def _above(q: np.ndarray, e: np.ndarray, value: float) -> int:
    """How many eigenvalues are greater than ``value``."""
    return int((_from_top(q, e, value)[0] > 0).sum())


def _refined(q: np.ndarray, e: np.ndarray, value: float, room: float, lower: int) -> float:
    """The eigenvalue near ``value`` that has ``lower`` smaller ones, by bisection."""
    wanted = len(q) - lower
    low, high = value - room, value + room
    while _above(q, e, low) < wanted:
        low -= 2 * (high - low)
    while _above(q, e, high) >= wanted:
        high += 2 * (high - low)
    while (middle := (low + high) / 2) not in (low, high) and high - low > 4 * EPS * abs(middle):
        low, high = (middle, high) if _above(q, e, middle) >= wanted else (low, middle)
    return (low + high) / 2


def _twisted(q: np.ndarray, e: np.ndarray, side: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of ``value`` from the twisted factorisation with the least remainder."""
    size, tiny = len(q), EPS ** 2 * (abs(value) or 1.0)
    pivots, rests = _from_top(q, e, value)
    below, ends = np.ones(size), np.empty(size)
    ends[-1] = q[-1] - value
    for i in range(size - 2, -1, -1):
        below[i + 1] = e[i] + ends[i + 1] or tiny
        ends[i] = ends[i + 1] * q[i] / below[i + 1] - value
    twist = int(np.argmin(np.abs(rests + ends + value)))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -side[i] / pivots[i] * vector[i + 1]
    for i in range(twist, size - 1):
        vector[i + 1] = -side[i] / below[i + 1] * vector[i]
    return vector / np.linalg.norm(vector)
