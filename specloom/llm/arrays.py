"""NumPy building blocks for the work inside one task."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Any odd number has an inverse modulo 2**64. This one is the golden ratio's fraction.
_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Make every bit of unsigned 64-bit values depend on all the others (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of a sequence of unsigned symbols in constant time. Equal spans get equal hashes."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        powers, self._inverses = (
            _compute_powers(_CACHED_POWERS)
            if size < _CACHED_POWERS
            else _compute_powers.__wrapped__(size + 1)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum((symbols + np.uint64(1)) * powers[1 : size + 1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the given half-open spans."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all spans of one length, in order. Their high bits are the well-mixed ones."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]


@lru_cache(maxsize=1)
def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with the given starts and lengths, one after another."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal values."""
    return (
        find_runs_from_breaks(values[1:] != values[:-1])
        if len(values)
        else (np.empty(0, int), np.empty(0, int))
    )


def find_runs_from_breaks(is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run, given whether a new one begins at each element but the first."""
    is_edge = np.ones(len(is_break) + 2, bool)
    is_edge[1:-1] = is_break
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most ``limit``. A larger element stands alone."""
    totals = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(totals.searchsorted(totals[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. ``roots`` names every element's set by its smallest member."""
    while len(left):
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(onward := roots[roots], roots):
            roots[:] = onward
