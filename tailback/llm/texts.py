"""Vectorised byte and word operations on text batches that avoid per-word Python objects."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
    mix64,
)

# Words are delimited by ASCII whitespace, both in these patterns and in ``word_spans``.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Small chunks keep NumPy's temporary arrays in the CPU cache.
PORTION_BYTES = 2**19
MAX_BATCH_TEXTS = 4096

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def text_batch_slices(
    texts: pa.Array, max_bytes: int = PORTION_BYTES, max_texts: int = MAX_BATCH_TEXTS
) -> Iterator[slice]:
    """Slice a batch by byte size and text count, without splitting individual texts."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes, max_texts)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, **limits: int
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in bounded-size chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_batch_slices(texts, **limits)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)("text")


def as_bytes(strings: pa.Array) -> RaggedArray:
    """Convert a string or binary array, which must not contain nulls, to a ragged byte array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def as_binaries(rows: RaggedArray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array. The inverse of ``as_bytes``."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.offsets) - 1, buffers)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. The inverse of ``as_lists``."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def pad_texts(texts: pa.Array, before: str = "", after: str = "\n") -> RaggedArray:
    """Return the UTF-8 bytes of each text with ``before`` prepended and ``after`` appended."""
    before, after, separator = (
        pa.scalar(value, texts.type) for value in (before, after, "")
    )
    return as_bytes(pc.binary_join_element_wise(before, texts, after, separator))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def spans_between(is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans between separators. The last byte must be a separator."""
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    return boundaries[0::2], boundaries[1::2]


def word_spans(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the output of ``pad_texts``."""
    return spans_between(is_space(texts.values))


def hash_spans(texts: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Compute a 64-bit hash of each span in 8-byte blocks. Spans must be in ascending order."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    block_idx = concat_ranges(1, extra_blocks)
    pos = np.repeat(starts[long_spans], extra_blocks) + 8 * block_idx
    blocks = (
        u64_view[pos]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], extra_blocks) - pos, 8)
        ]
    )
    blocks = mix64(mix64(blocks) + block_idx.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(blocks, sizes_to_offsets(extra_blocks)[:-1])
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words, in order."""
    data = pad_texts(texts)
    return hash_spans(data, *word_spans(data))
