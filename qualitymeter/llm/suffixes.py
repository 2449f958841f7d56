"""Sorting suffixes of byte strings by comparing hashes.

Prefix sums of a polynomial hash give the hash of any substring at once. The common
extension of two suffixes is then found by binary search, so a comparison takes
logarithmic time whatever the texts hold, and a merge sort puts suffixes in order.
"""

from __future__ import annotations

import numpy as np

from qualitymeter.llm.wordhash import BASE, powers

BASES = (BASE, np.uint64(0xD6E8FEB86659FD93))


class SubstringHashes:
    """Hashes of all substrings of one stretch of bytes, equal for equal strings."""

    _tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        up, self.down = self._table(which, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    @classmethod
    def _table(cls, which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of a base and of its inverse modulo 2**64."""
        if which not in cls._tables or len(cls._tables[which][0]) < size:
            inverse = np.uint64(pow(int(BASES[which]), -1, 1 << 64))
            cls._tables[which] = powers(BASES[which], size), powers(inverse, size)
        return cls._tables[which]

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]


def common_extension(hashes: SubstringHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``."""
    low = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        longer = np.minimum(low + step, limit)
        low = np.where(hashes.of(a, longer) == hashes.of(b, longer), longer, low)
        step >>= 1
    return low


def sort_suffixes(data: np.ndarray, hashes: SubstringHashes, starts: np.ndarray, groups: np.ndarray,
                  limit: int) -> np.ndarray:
    """Order suffixes within their groups by their first ``limit`` bytes.

    Returns positions into ``starts``, group by group. Runs of doubling width are
    merged in all groups at once: an element's new place is its place in its own run
    plus its rank in the neighbouring run. Every suffix has at least ``limit`` bytes.
    """
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.append(True, groups[order][1:] != groups[order][:-1]))[:len(order)]
    sizes = np.diff(np.append(first, len(order)))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(order)) - base
    width = 1
    while width < sizes.max(initial=0):
        run = place // width
        other = (run ^ 1) * width
        active = np.flatnonzero(other < size)
        low = np.zeros(len(active), np.int64)
        high = np.minimum(width, size[active] - other[active])
        own, begin, left = starts[order[active]], base[active] + other[active], run[active] % 2 == 0
        while (open_ones := np.flatnonzero(low < high)).size:
            middle = (low[open_ones] + high[open_ones]) // 2
            rival = starts[order[begin[open_ones] + middle]]
            goes_after = _after(data, hashes, own[open_ones], rival, limit, ~left[open_ones])
            low[open_ones] = np.where(goes_after, middle + 1, low[open_ones])
            high[open_ones] = np.where(goes_after, high[open_ones], middle)
        target = np.arange(len(order))
        target[active] = (base[active] + np.minimum(run[active], run[active] ^ 1) * width
                          + place[active] % width + low)
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, width * 2
    return order


def _after(data, hashes, own, rival, limit: int, ties: np.ndarray) -> np.ndarray:
    """Whether each suffix goes after its rival; equal ones as ``ties`` says."""
    shared = common_extension(hashes, own, rival, limit)
    inside = np.minimum(shared, limit - 1)
    return np.where(shared == limit, ties, data[own + inside] > data[rival + inside])


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Compare the strings at ``a`` and ``b`` byte by byte."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    parts = [(windows[a[i:i + 4096]] == windows[b[i:i + 4096]]).all(axis=1) for i in range(0, len(a), 4096)]
    return np.concatenate([np.zeros(0, bool), *parts])
