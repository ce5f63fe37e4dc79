"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Number of hashes mixed per chunk, sized to fit in the CPU cache.
_HASH_ROWS = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges whose total cost exceeds ``budget`` by at most one row."""
    if len(costs):
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(costs)])


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values, axis=None)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` using a plain sort, which is several times faster. Values must fit in 32 bits."""
    return (
        np.sort((values.astype(np.int64) << 32) + np.arange(len(values))) & 0xFFFFFFFF
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis, skipping bounds checks for speed. All ``indices`` must be in range."""
    if values.ndim == 1:
        return values.take(indices, mode="wrap")
    gathered = np.empty((len(values), len(indices)), values.dtype)
    for row, out_row in zip(values, gathered, strict=True):
        row.take(indices, out=out_row, mode="wrap")
    return gathered


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division by a scalar, which is several times faster in NumPy."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` and a sorted copy of int64 hashes, using a plain sort when high bits differ."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = gather(hashes, order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        return gather(order, exact_order), gather(sorted_hashes, exact_order)
    return order, sorted_hashes


def hash_fields(fields: np.ndarray, prefix: np.ndarray | None = None) -> np.ndarray:
    """Compute a 64-bit hash for each column of an int64 matrix. ``prefix`` is the hash of any preceding fields."""
    hashes = (
        np.full(fields.shape[1], _GOLDEN_RATIO_64)
        if prefix is None
        else prefix.view(np.uint64).copy()
    )
    for start in range(0, len(hashes), _HASH_ROWS):
        chunk = hashes[start : start + _HASH_ROWS]
        for field in fields[:, start : start + _HASH_ROWS]:
            chunk += field.view(np.uint64)
            for _ in range(2):
                chunk *= _GOLDEN_RATIO_64
                chunk ^= chunk >> np.uint64(32)
    return hashes.view(np.int64)
