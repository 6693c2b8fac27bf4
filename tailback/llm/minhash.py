"""Weighted word shingles, their ProbMinHash signatures and their exact similarity.

The similarity is the probability Jaccard index of Moulton and Jiang, "Maximally Consistent Sampling
and the Jaccard Index of Probability Distributions" (2018). For texts without repeated shingles it
is the ordinary Jaccard index. The signatures follow Ertl, "ProbMinHash" (2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailback.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from tailback.llm.texts import hash_words


class Shingles(NamedTuple):
    """Sorted, distinct shingle hashes for each text in a batch, with their weights."""

    hashes: RaggedArray
    weights: np.ndarray


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build lowercase shingles of ``width`` words, weighted 1 + ln n for n occurrences in a text.

    A text with fewer than ``width`` words, or none, produces a single shingle.
    """
    words = hash_words(pc.utf8_lower(texts))
    sizes = words.sizes()
    offsets = sizes_to_offsets(sizes + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = words.values

    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        windows *= GOLDEN_RATIO_64
        windows += padded[shift : shift + len(windows)]
    counts = np.maximum(sizes - width + 1, 1)
    hashes = mix64(windows[concat_ranges(offsets[:-1], counts)])
    distinct, occurrences = RaggedArray(hashes, sizes_to_offsets(counts)).tally()
    return Shingles(distinct, 1 + np.log(occurrences))


def minhash_signatures(shingles: Shingles, length: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``length`` registers for each text.

    Two texts agree in a register with probability equal to their similarity.

    Each shingle generates a Poisson process with its weight as the rate, and each arrival is
    assigned to a random register. A register stores the shingle with the earliest arrival. Arrival
    times and registers are seeded only by the shingle's hash. Sampling stops for a shingle once its
    time exceeds that of every register of its text, which in a long text is after one arrival.
    """
    seeds = shingles.hashes.values
    weights = shingles.weights
    text_idx = shingles.hashes.owners()
    num_texts = len(shingles.hashes.offsets) - 1
    min_times = np.full(num_texts * length, np.inf)
    signatures = np.zeros(num_texts * length, np.uint64)
    last_times, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        # Short texts need many arrivals per shingle, so draw them in increasingly large batches.
        draw_idx = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )[:, None]
        random_bits = mix64(seeds + draw_idx * GOLDEN_RATIO_64)
        uniform = ((random_bits >> 32).view(np.int64) + 0.5) / 2**32
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        register_idx = text_idx * length + (
            (random_bits & 0xFFFFFFFF).view(np.int64) * length >> 32
        )

        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        earliest = np.flatnonzero(min_times[register_idx] == times)
        signatures[register_idx.ravel()[earliest]] = seeds[earliest % len(seeds)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, length).max(axis=1)[text_idx]
        )
        seeds = seeds[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        num_draws += len(draw_idx)
    return signatures.reshape(num_texts, length)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal LSH bands and return one hash per band."""
    positions = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    return (
        mix64(signatures + positions)
        .reshape(len(signatures), bands, -1)
        .sum(2)
        .view(np.int64)
    )


class ShingleComparator:
    """Compare texts, identified by index, on their full shingle sets."""

    def __init__(self, shingles: Shingles):
        encoded = pa.array(shingles.hashes.values).dictionary_encode()
        self._shingle = encoded.indices.to_numpy()
        self._weights = shingles.weights
        self._offsets = shingles.hashes.offsets
        self._sizes = shingles.hashes.sizes()
        self._mass = np.add.reduceat(self._weights, self._offsets[:-1])
        self._weight_in_one = np.zeros(len(encoded.dictionary))

    def _aligned(
        self, query: int, rows: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the shingles at ``rows`` in text ``query`` and in their own texts."""
        query_rows = slice(self._offsets[query], self._offsets[query + 1])
        self._weight_in_one[self._shingle[query_rows]] = self._weights[query_rows]
        query_weights = self._weight_in_one[self._shingle[rows]]
        self._weight_in_one[self._shingle[query_rows]] = 0
        return query_weights, self._weights[rows]

    def upper_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return similarity upper bounds, attained if shared shingles have proportional weights."""
        x, y = self._aligned(
            query, concat_ranges(self._offsets[candidates], self._sizes[candidates])
        )
        starts = sizes_to_offsets(self._sizes[candidates])[:-1]
        x_overlap = np.add.reduceat(x, starts) / self._mass[query]
        y_overlap = np.add.reduceat(y * (x > 0), starts) / self._mass[candidates]
        with np.errstate(divide="ignore"):
            return 1 / (1 / x_overlap + 1 / y_overlap - 1)

    def similarity(self, query: int, candidate: int) -> float:
        """Return the exact probability Jaccard index of two texts.

        This is the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).
        """
        x, y = self._aligned(
            query, slice(self._offsets[candidate], self._offsets[candidate + 1])
        )
        x, y = x[x > 0], y[x > 0]
        by_ratio = np.argsort(x / y)
        x, y = x[by_ratio], y[by_ratio]
        # Sorted by ratio, the y term is the maximum up to shingle i and the x term after it.
        x_mass = self._mass[query] - np.cumsum(x)
        y_mass = self._mass[candidate] - y.sum() + np.cumsum(y)
        return float((1 / (x_mass / x + y_mass / y)).sum())
