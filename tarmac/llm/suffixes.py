"""Sorting the suffixes of a byte buffer by comparing hashes.

Prefix hashes give the hash of any stretch of the buffer in constant time, so
a binary search finds how far two suffixes agree and one byte decides their
order. A merge sort over such comparisons orders many small groups at once.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class SuffixComparer:
    """Compares suffixes of ``text`` over their first ``length`` bytes, which must lie inside it."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        size = len(text)
        falling = np.full(size, INVERSE)
        falling[:1] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * np.cumprod(falling))))
        rising = np.full(size + 1, BASE)
        rising[0] = 1
        self.powers = np.cumprod(rising)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of leading bytes on which the suffixes at ``a`` and ``b`` agree, up to ``length``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length, np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            one = (self.sums[a + middle] - self.sums[a]) * self.powers[a]
            other = (self.sums[b + middle] - self.sums[b]) * self.powers[b]
            same = one == other
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``, or is equal where ``or_equal`` holds."""
        agree = self.common(a, b)
        differ = agree < self.length
        last = np.minimum(agree, self.length - 1)
        return np.where(differ, self.text[a + last] < self.text[b + last], or_equal)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equality over ``length`` bytes: hashes first, then the bytes themselves."""
        same = self.common(a, b) == self.length
        for part in np.array_split(np.flatnonzero(same), 1 + np.count_nonzero(same) // 20_000):
            reach = np.arange(self.length)
            same[part] = (self.text[a[part, None] + reach] == self.text[b[part, None] + reach]).all(axis=1)
        return same


def merge_sort(comparer: SuffixComparer, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Stable order of the suffixes at ``starts`` within each group; members of a group lie side by side."""
    size = len(starts)
    order = np.arange(size)
    change = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    counts = np.diff(np.append(change, size))
    first = np.repeat(change, counts)
    end = first + np.repeat(counts, counts)
    width = 1
    while width < counts.max(initial=0):
        active = np.flatnonzero(end - first > width)
        place = active - first[active]
        run = place // width
        right = run % 2 == 1
        # Count the members of the neighbouring run that come before each one.
        low = np.minimum(first[active] + (run ^ 1) * width, end[active])
        begin, high = low.copy(), np.minimum(low + width, end[active])
        own = starts[order[active]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            passed = comparer.before(starts[order[middle]], own[open_], right[open_])
            low[open_[passed]] = middle[passed] + 1
            high[open_[~passed]] = middle[~passed]
        target = first[active] + run // 2 * 2 * width + place % width + low - begin
        merged = order.copy()
        merged[target] = order[active]
        order = merged
        width *= 2
    return order
