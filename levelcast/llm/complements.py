"""Bin packing on a length histogram: exact-fit combinations first, then best-fit decreasing for the rest.

Pieces of the same length are interchangeable, so the running time and output size depend only on
the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
_MOST_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """A combination of ``pieces`` (length to count) and the number of ``sequences`` packed with it."""

    pieces: Mapping[int, int]
    sequences: int


def packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack every piece in ``histogram``, which maps each length to its count."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"a piece must have between 1 and {capacity} tokens")
    stock = np.zeros(capacity + 1, np.int64)
    stock[list(histogram)] = list(histogram.values())
    exact_patterns = list(_exact_fit_patterns(SumIndex(stock), capacity))
    return exact_patterns + _best_fit_decreasing(stock, capacity)


class SumIndex:
    """Lookup tables counting the ways to form each sum from one, two or three of the lengths in ``stock``."""

    def __init__(self, stock: np.ndarray):
        self.stock = stock
        self.ways = [(np.arange(len(stock)) == 0).astype(np.int64)]
        for _ in range(_MOST_COMPLEMENTS):
            self.ways.append(np.convolve(self.ways[-1], stock > 0)[: len(stock)])

    def complements(
        self, gap: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to ``gap``, most balanced first to save short pieces for small gaps."""
        if not self.ways[size][gap]:
            return
        if not size:
            yield ()
            return
        candidates = np.arange(math.ceil(gap / size), min(gap, max_length) + 1)
        for first in candidates[
            (self.stock[candidates] > 0) & (self.ways[size - 1][gap - candidates] > 0)
        ].tolist():
            for rest in self.complements(gap - first, size - 1, first):
                yield first, *rest
                if not self.stock[first]:
                    break

    def consume(self, pieces: Mapping[int, int]) -> int:
        """Remove this combination from the stock as many times as possible and return that count."""
        repeats = int(
            min(self.stock[length] // count for length, count in pieces.items())
        )
        for length, count in pieces.items() if repeats else ():
            self.stock[length] -= repeats * count
            if not self.stock[length]:
                self.ways = [
                    self._without(length, size) for size in range(len(self.ways))
                ]
        return repeats

    def _without(self, length: int, size: int) -> np.ndarray:
        """Recompute ``ways[size]`` without ``length``, by inclusion-exclusion over its positions in a combination."""
        ways = self.ways[size].copy()
        for k in range(1, size + 1):
            affected = ways[k * length :]
            affected += (
                (-1) ** k * math.comb(size, k) * self.ways[size - k][: len(affected)]
            )
        return ways


def _exact_fit_patterns(index: SumIndex, capacity: int) -> Iterator[PackingPattern]:
    """Yield exact fits, longest piece first. Exact pairs are always optimal, so they precede larger combinations."""
    for sizes in ((0, 1), range(2, _MOST_COMPLEMENTS + 1)):
        for anchor in np.flatnonzero(index.stock)[::-1].tolist():
            combinations = (
                combo
                for size in sizes
                for combo in index.complements(capacity - anchor, size, anchor)
            )
            while (
                index.stock[anchor]
                and (complement := next(combinations, None)) is not None
            ):
                pieces = Counter((anchor, *complement))
                if num_sequences := index.consume(pieces):
                    yield PackingPattern(pieces, num_sequences)


def _best_fit_decreasing(stock: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the least free space that still fits it."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.pieces.items()
        )

    patterns: list[PackingPattern] = []
    for length in np.flatnonzero(stock)[::-1].tolist():
        remaining = int(stock[length])
        while remaining:
            best_idx = bisect_left(patterns, length, key=free_space)
            best = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern({}, 0)
            )
            per_seq = min(free_space(best) // length, remaining)
            filled = min(best.sequences or remaining, remaining // per_seq)
            insort(
                patterns,
                PackingPattern(
                    Counter(best.pieces) + Counter({length: per_seq}), filled
                ),
                key=free_space,
            )
            if filled < best.sequences:
                insort(
                    patterns,
                    PackingPattern(best.pieces, best.sequences - filled),
                    key=free_space,
                )
            remaining -= per_seq * filled
    return patterns
