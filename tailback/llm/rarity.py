"""Approximate corpus word frequencies in a bounded-size hash table.

Hash collisions can overestimate a word's frequency but never underestimate it. Counts are rounded
up to levels on a logarithmic scale, and each slot takes one byte.
"""

from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailback.llm.texts import hash_words, text_batch_slices

LEVEL_BITS = 6
LEVELS_PER_DOUBLING = 1.5
SLOTS_PER_TEXT = 2
BLOCK_SLOTS = 2**12
# Caps the collected and broadcast table at 32 MB, regardless of corpus size.
MAX_SLOTS = 2**25


def lookup_levels(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Look up each word's frequency level by the low bits of its hash."""
    return levels[hashes.view(np.int64) & (len(levels) - 1)]


def level_to_count(level: np.ndarray) -> np.ndarray:
    """Convert a frequency level to an approximate count. Only level 0 maps to a count of 1."""
    return np.exp2(level / LEVELS_PER_DOUBLING)


def _block_levels(
    key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one block's per-task counts into frequency levels. Spark inspects these type hints."""
    counts = np.zeros(BLOCK_SLOTS)
    for batch in batches:
        slots, partial_counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        counts += np.bincount(slots, partial_counts, BLOCK_SLOTS)
    levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1)))
    levels = np.minimum(levels, 2**LEVEL_BITS - 1).astype(np.uint8)
    yield pa.record_batch({"block": [key[0].as_py()], "levels": [levels.tobytes()]})


def word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Count all words in the ``text`` column and return the frequency level of every slot."""
    num_slots = min(
        max(2 ** (SLOTS_PER_TEXT * texts.count()).bit_length(), BLOCK_SLOTS), MAX_SLOTS
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int32)
        for batch in batches:
            for chunk in text_batch_slices(batch["text"]):
                hashes = hash_words(batch["text"][chunk]).values
                np.add.at(counts, hashes.view(np.int64) & (num_slots - 1), np.int32(1))
        used_slots = np.flatnonzero(counts > 0)
        offsets = np.searchsorted(
            used_slots, np.arange(0, num_slots + 1, BLOCK_SLOTS)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "block": np.arange(num_slots // BLOCK_SLOTS),
                "slots": pa.ListArray.from_arrays(
                    offsets, (used_slots % BLOCK_SLOTS).astype(np.int16)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts[used_slots]),
            }
        )

    blocks = (
        texts.select("text")
        .mapInArrow(
            count_words, "block bigint, slots array<smallint>, counts array<int>"
        )
        .groupBy("block")
        .applyInArrow(_block_levels, "block bigint, levels binary")
    )
    table = np.zeros((num_slots // BLOCK_SLOTS, BLOCK_SLOTS), np.uint8)
    for block, levels in blocks.collect():
        table[block] = np.frombuffer(levels, np.uint8)
    return table.ravel()
