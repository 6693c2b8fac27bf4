"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join; see Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection" (2008). With words sorted in a global order, rarest first, two similar
lines must share a word in their prefixes. Each line is indexed by its prefix words, and each word's
postings are filtered by line length, by the word's position and by a bitmap of the line's words.
The remaining candidate pairs are verified on their actual word sets.

One earlier match is enough to remove a line, so a large cluster of similar lines needs no all-pairs
comparison: every line is first checked against its best candidates only. Lines that are still
unresolved are then joined with all their candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.binding import let
from tailback.llm.arrays import (
    VALUE_BITS,
    RaggedArray,
    change_mask,
    batch_slices,
    concat_ranges,
    mix64,
)
from tailback.llm.frames import map_group_batches, with_lookup_fields
from tailback.llm.rarity import (
    LEVEL_BITS,
    level_to_count,
    lookup_levels,
    word_frequency_levels,
)
from tailback.llm.texts import WORD, hash_words, text_or_empty, text_batch_slices
from tailback.operators.joins import replicate_to_cells, lookup_join
from tailback.workspace import materialize, release

BUCKET_LINES = 2048
PAIR_BATCH_SIZE = 2**17

_WORD_BITS = VALUE_BITS - LEVEL_BITS
# Subtracted from the threshold so that rounding cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9
# A bucket key is 32 bits of a word's hash followed by a slice id (0 if its postings are not split).
_SLICE_BITS = 32
_POSTING_SCHEMA = "bucket bigint, doc bigint, place bigint, size int, reach int, low bigint, high bigint"


def _document_key() -> Column:
    """Build a key from the document's corpus order and a text hash that separates duplicate ids."""
    text_hash = F.xxhash64(text_or_empty())
    fallback_id = F.shiftrightunsigned(text_hash, 2).bitwiseOR(2**62)
    doc = F.coalesce(F.col("doc_id").cast("bigint"), fallback_id)
    return F.struct(doc.alias("doc"), text_hash.alias("variant"))


def _line_id(doc_col: str = "doc", place_col: str = "place") -> Column:
    """Build a line identifier that sorts in corpus order."""
    return F.struct(F.col(doc_col).alias("doc"), F.col(place_col).alias("place"))


def _is_blank(line: Column) -> Column:
    """Check whether a line has no words. Testing the first character skips the regex for most."""
    return (line < "!") & ~line.rlike(WORD)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with the location of its first occurrence."""
    lines = docs.select(_document_key().alias("key"), "text").select(
        "key.*", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    first = F.min(F.struct("doc", "number", "variant")).alias("first")
    # The low 32 bits of ``place`` only break ties between documents that share an id.
    line_number = F.col("first.number").cast("bigint")
    text_hash = F.col("first.variant")
    place = F.shiftleft(line_number, 32).bitwiseOR(F.shiftrightunsigned(text_hash, 32))
    first_occurrences = (
        lines.filter(~_is_blank(F.col("text"))).groupBy("text").agg(first)
    )
    return first_occurrences.select("first.*", place.alias("place"), "text")


def _word_bitmaps(words: RaggedArray) -> np.ndarray:
    """Build a 128-bit bitmap per line, in which each word flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the number of differing words.
    """
    bits = np.uint64(1) << (words.values & 63)
    high_bits = bits * ((words.values >> 6) & 1)
    halves = [
        np.bitwise_xor.reduceat(half, words.offsets[:-1])
        for half in (bits ^ high_bits, high_bits)
    ]
    return np.array(halves).view(np.int64)


def _build_prefix_postings(
    lines: pa.RecordBatch, levels: np.ndarray, threshold: float, bucket_lines: int
) -> pa.RecordBatch:
    """Build a posting for each prefix word of each line, skipping words unique to that line.

    ``reach`` is the size of the largest line that can match if this is their first common word.
    Two postings pass the length and positional filters if neither's size exceeds the other's reach.
    """
    hashes = hash_words(lines["text"])
    word_ids = hashes.values & np.uint64(2**_WORD_BITS - 1)
    sort_keys = (
        lookup_levels(word_ids, levels).astype(np.uint64) << _WORD_BITS
    ) | word_ids
    words, _ = RaggedArray(sort_keys, hashes.offsets).tally()
    sizes = words.sizes()

    prefix_sizes = sizes - np.ceil(threshold * sizes).astype(np.int64) + 1
    line = np.repeat(np.arange(len(sizes)), prefix_sizes)
    position = concat_ranges(0, prefix_sizes)
    word = words.values[words.offsets[line] + position]
    non_unique = np.flatnonzero(word >> _WORD_BITS)
    line = line[non_unique]
    position = position[non_unique]
    word = word[non_unique]

    doc = lines["doc"].to_numpy()[line]
    place = lines["place"].to_numpy()[line]
    size = sizes[line]
    num_slices = np.ceil(level_to_count(word >> _WORD_BITS) / bucket_lines).astype(
        np.uint64
    )
    slice_id = np.where(
        num_slices > 1, 1 + mix64(place.view(np.uint64)) % num_slices, 0
    )
    max_match_size = np.minimum(
        (size - position) * (1 + threshold) / threshold - size, 2**31 - 1
    )
    low, high = _word_bitmaps(words)[:, line]
    return pa.record_batch(
        {
            "bucket": ((word << _SLICE_BITS) | slice_id).view(np.int64),
            "doc": doc,
            "place": place,
            "size": size.astype(np.int32),
            "reach": max_match_size.astype(np.int32),
            "low": low,
            "high": high,
        }
    )


def _max_difference_ratio(threshold: float) -> float:
    """Return the largest symmetric difference of matching lines, relative to their summed sizes."""
    return (1 - threshold) / (1 + threshold)


def _candidate_pairs(
    postings: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices and Hamming distances of the same-bucket pairs that pass the filters."""
    bucket = np.cumsum(change_mask(postings["bucket"].to_numpy())) << 32
    by_size = np.argsort(bucket + postings["size"].to_numpy())
    size, max_match_size, low, high = (
        postings[name].to_numpy()[by_size] for name in ("size", "reach", "low", "high")
    )
    row = np.arange(len(size))
    pair_counts = np.maximum(
        np.searchsorted(bucket + size, bucket + max_match_size, "right") - row - 1, 0
    )
    for chunk in batch_slices(pair_counts, PAIR_BATCH_SIZE, len(row)):
        left, right = np.repeat(row[chunk], pair_counts[chunk]), concat_ranges(
            row[chunk] + 1, pair_counts[chunk]
        )
        distance = sum(
            np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
            for half in (low, high)
        )
        passing = np.flatnonzero(
            distance <= _max_difference_ratio(threshold) * (size[left] + size[right])
        )
        passing = passing[size[left[passing]] <= max_match_size[right[passing]]]
        yield by_size[left[passing]], by_size[right[passing]], distance[passing].astype(
            np.int64
        )


def _filter_postings(postings: pa.Table, threshold: float) -> pa.Table:
    """Keep the postings that may be part of a match and add each one's nearest earlier candidate.

    ``has_more`` flags postings that have further candidates, or may have some in another slice.
    """
    doc = postings["doc"].to_numpy()
    place = postings["place"].to_numpy()
    is_sliced = postings["bucket"].to_numpy() % 2**_SLICE_BITS > 0
    keep_mask = is_sliced.copy()
    candidate_counts = np.zeros(len(doc), np.int64)
    nearest = np.full(len(doc), np.iinfo(np.int64).max)
    for left, right, distance in _candidate_pairs(postings, threshold):
        is_ordered = np.where(
            doc[left] == doc[right], place[left] < place[right], doc[left] < doc[right]
        )
        earlier = np.where(is_ordered, left, right)
        later = np.where(is_ordered, right, left)
        keep_mask[left] = keep_mask[right] = True
        np.add.at(candidate_counts, later, 1)
        np.minimum.at(nearest, later, (distance << 32) | earlier)

    earlier = pa.array(
        nearest[keep_mask] % 2**32, mask=candidate_counts[keep_mask] == 0
    )
    return (
        postings.filter(keep_mask)
        .append_column("earlier_doc", postings["doc"].take(earlier))
        .append_column("earlier_place", postings["place"].take(earlier))
        .append_column(
            "has_more", pa.array((is_sliced | (candidate_counts > 1))[keep_mask])
        )
    )


def _candidate_postings(
    lines: DataFrame, threshold: float, bucket_lines: int
) -> DataFrame:
    levels = lines.sparkSession.sparkContext.broadcast(word_frequency_levels(lines))

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_batch_slices(batch["text"]):
                yield _build_prefix_postings(
                    batch[chunk], levels.value, threshold, bucket_lines
                )

    filtered = map_group_batches(
        lines.select("doc", "place", "text").mapInArrow(
            build_postings, _POSTING_SCHEMA
        ),
        "bucket",
        partial(_filter_postings, threshold=threshold),
        f"{_POSTING_SCHEMA}, earlier_doc bigint, earlier_place bigint, has_more boolean",
    )
    nearest = F.when(
        F.col("earlier_doc").isNotNull(), _line_id("earlier_doc", "earlier_place")
    )
    word = F.shiftright("bucket", _SLICE_BITS)
    with_ids = filtered.withColumns(
        {"word": word, "line": _line_id(), "earlier": nearest}
    )
    postings = materialize(
        with_ids.drop("bucket", "doc", "place", "earlier_doc", "earlier_place")
    )
    levels.unpersist()
    return postings


def _all_candidates(
    probes: DataFrame, postings: DataFrame, threshold: float, bucket_lines: int
) -> DataFrame:
    """Pair each probe ``line`` with every ``earlier`` line on its word that passes the filters."""
    sides = (side.drop("earlier", "has_more") for side in (probes, postings))
    probes, targets = replicate_to_cells(*sides, ["word"], F.lit(1), bucket_lines)
    join_condition = F.expr(f"""
        a.cell = b.cell AND a.size <= b.reach AND b.size <= a.reach
        AND bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)
            <= {_max_difference_ratio(threshold)}D * (a.size + b.size)
        AND b.line < a.line
    """)
    pairs = probes.alias("a").join(targets.alias("b"), join_condition)
    return pairs.select("a.line", F.col("b.line").alias("earlier"))


def _verify_candidates(
    pairs: DataFrame, candidate_lines: DataFrame, threshold: float
) -> DataFrame:
    """Return the lines whose Jaccard similarity to an earlier candidate meets the threshold."""
    with_text = lookup_join(pairs.distinct(), candidate_lines, ["line"])
    text_pairs = lookup_join(
        with_text, candidate_lines.toDF("earlier", "earlier_text"), ["earlier"]
    )
    word_sets = F.transform(
        F.array("text", "earlier_text"),
        lambda text: F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)),
    )

    def is_similar(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets[0], sets[1]))
        return overlap * (1 + threshold) >= threshold * (
            F.size(sets[0]) + F.size(sets[1])
        )

    return materialize(
        text_pairs.filter(let(word_sets, is_similar)).select("line").distinct()
    )


def _retained_line_numbers(
    lines: DataFrame, threshold: float, bucket_lines: int
) -> DataFrame:
    """Return, per document ``key``, the ``numbers`` of its distinct lines with no earlier match."""
    postings = _candidate_postings(lines, threshold, bucket_lines)
    lines = lines.withColumn("line", _line_id())
    candidate_lines = materialize(
        lines.select("line", "text").join(postings, "line", "left_semi")
    )

    first_pass_matches = _verify_candidates(
        postings.select("line", "earlier").dropna(), candidate_lines, threshold
    )
    unresolved = materialize(
        postings.filter("has_more").join(first_pass_matches, "line", "left_anti")
    )
    remaining_pairs = _all_candidates(unresolved, postings, threshold, bucket_lines)
    second_pass_matches = _verify_candidates(
        remaining_pairs, candidate_lines, threshold
    )

    retained = materialize(
        lines.join(first_pass_matches.union(second_pass_matches), "line", "left_anti")
        .groupBy(F.struct("doc", "variant").alias("key"))
        .agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    )
    release(
        postings, candidate_lines, first_pass_matches, unresolved, second_pass_matches
    )
    return retained


def _filter_lines(line_numbers: Column) -> Column:
    """Rebuild the text from the given lines and any blank lines, and count the lines removed."""

    def select_lines(lines: Column) -> Column:
        def build_result(retained: Column) -> Column:
            text = F.array_join(F.transform(retained, lambda i: F.get(lines, i)), "\n")
            num_removed = F.coalesce(
                F.array_size(lines) - F.array_size(retained), F.lit(0)
            )
            return F.struct(text.alias("text"), num_removed.alias("lines_removed"))

        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        return let(
            F.sort_array(F.concat(blank_indices, F.coalesce(line_numbers, F.array()))),
            build_result,
        )

    return let(F.split("text", "\n"), select_lines)


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_lines: int = BUCKET_LINES
) -> DataFrame:
    """Remove duplicate lines from ``text`` and count them in ``lines_removed``.

    A line is removed if its word set has a Jaccard similarity of at least ``threshold`` with any
    earlier line, removed or not. Lines are ordered by ``doc_id`` and then by position. Words are
    compared exactly. Blank lines and null texts are preserved, and no rows are dropped.

    Rows with the same id and text are one document and get the same result. Different texts that
    share an id are interleaved by line, and rows without an id sort last, both deterministically.
    ``bucket_lines`` limits the lines compared per bucket; it does not affect the result.
    """
    if not _EPSILON < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    lines = materialize(_distinct_lines(docs))
    retained = _retained_line_numbers(lines, threshold - _EPSILON, bucket_lines)
    release(lines)
    return with_lookup_fields(
        docs, _document_key(), retained, lambda row: _filter_lines(row["numbers"])
    )
