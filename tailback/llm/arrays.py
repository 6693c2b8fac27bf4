"""NumPy utilities for vectorised operations on batches of short sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# ``RaggedArray.tally`` packs a row index and a value into one 64-bit sort key.
VALUE_BITS = 48
MAX_RUNS = 2 ** (64 - VALUE_BITS)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def batch_slices(sizes: np.ndarray, max_size: int, max_items: int) -> Iterator[slice]:
    """Yield consecutive slices within both limits; an item over ``max_size`` gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values, truncated to ``VALUE_BITS``, and counts."""
        if len(self.offsets) - 1 > MAX_RUNS:
            raise ValueError(f"cannot tally more than {MAX_RUNS} runs at once")
        mask = np.uint64(2**VALUE_BITS - 1)
        keys = (self.owners().view(np.uint64) << VALUE_BITS) | (self.values & mask)
        keys.sort()
        group_starts = np.flatnonzero(change_mask(keys))
        distinct = RaggedArray(
            keys[group_starts] & mask, np.searchsorted(group_starts, self.offsets)
        )
        return distinct, np.diff(group_starts, append=len(keys))
