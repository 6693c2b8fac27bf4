"""Group documents that are exact or near duplicates.

Identical texts are deduplicated first. Each distinct text is then assigned one LSH bucket per band
of its ProbMinHash signature. Two texts that share a bucket are linked if their exact similarity
meets the threshold, and the groups are the connected components of the resulting graph.

Candidate pairs are never materialized. Texts are partitioned into cells of bounded size, where a
task compares only texts that are not yet connected. The first passes assign each text to a single
cell with its neighbours, which resolves most buckets and connects even a very large cluster in
linear time. In buckets that still hold several groups, every text outside the largest group is then
compared with all other members.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm.frames import with_lookup_fields
from tailback.llm.minhash import (
    ShingleComparator,
    band_keys,
    minhash_signatures,
    weighted_shingles,
)
from tailback.llm.texts import as_lists, as_matrix, map_texts, text_or_empty
from tailback.operators.components import connected_components, relabel
from tailback.operators.evaluation import repartition_across_all_tasks
from tailback.operators.joins import replicate_to_cells, lookup_join
from tailback.workspace import materialize, release

# Each text counts as at least this many bytes, which bounds the number of texts per cell.
MIN_TEXT_BYTES = 2048
# Two independent random partitionings of a large cluster connect nearly all of it.
NEIGHBOURHOOD_PASSES = 2
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands. By default
    that is 2 in 10,000 at the threshold and 1 in a million at 0.85. ``cell_bytes`` limits the text
    that a task holds at once; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    cell_bytes: int = 4 * 2**20

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's LSH bucket for every band."""
        shingles = weighted_shingles(texts, self.shingle_words)
        return as_lists(
            band_keys(
                minhash_signatures(shingles, self.bands * self.band_rows), self.bands
            )
        )

    def link(self, cell: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` connecting all groups with a near-duplicate pair in the cell."""
        comparator = ShingleComparator(
            weighted_shingles(cell["text"].combine_chunks(), self.shingle_words)
        )
        buckets = as_matrix(cell["buckets"], self.bands)
        min_similarity = self.threshold - _EPSILON
        initial_group = cell["group"].to_numpy()
        group = initial_group.copy()
        for i in range(1, len(group)):
            unconnected = np.flatnonzero(group[:i] != group[i])
            shared_bands = (buckets[unconnected] == buckets[i]).sum(axis=1)
            pending = unconnected[
                np.argsort(-shared_bands)[: np.count_nonzero(shared_bands)]
            ]
            batch_size = 1
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                if len(batch) > 1:
                    batch = batch[comparator.upper_bounds(i, batch) >= min_similarity]
                for j in batch:
                    if (
                        group[j] != group[i]
                        and comparator.similarity(i, j) >= min_similarity
                    ):
                        group[group == group[i]] = group[j]
                pending = pending[group[pending] != group[i]]
                batch_size = 16 * batch_size
        return pa.table(
            {
                "a": initial_group[group != initial_group],
                "b": group[group != initial_group],
            }
        )


def _document_key() -> Column:
    """Build a document key from the id and text digest. Keys sort by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def _distinct_texts(docs: DataFrame, resemblance: SimilarityOptions) -> DataFrame:
    """Return each distinct text's ``node`` id, ``first`` document, row count and buckets."""
    sketches = docs.select(
        _document_key().alias("identity"),
        F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)).alias("load"),
        map_texts(resemblance.buckets, "array<bigint>", max_texts=256).alias("buckets"),
    )
    texts = sketches.groupBy("identity.digest").agg(
        F.min("identity").alias("first"),
        F.count("*").alias("rows"),
        F.first("load").alias("load"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(
        texts.drop("digest").withColumn("node", F.monotonically_increasing_id())
    )


def _filter_mixed_buckets(members: DataFrame, *columns: str) -> DataFrame:
    """Keep the members of buckets in which every given column has more than one distinct value."""
    is_mixed = F.array_min(F.array(*(F.min(name) != F.max(name) for name in columns)))
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed.alias("mixed")).filter("mixed")
    )
    return lookup_join(members, mixed_buckets, ["bucket"], "left_semi")


def _neighbourhood_cells(members: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Assign each node one ``cell``: the minimum node id within two bucket hops, plus a salt."""
    labelled = members.withColumn("home", F.col("node"))
    for key in ("bucket", "node", "bucket"):
        labelled = lookup_join(
            members, labelled.groupBy(key).agg(F.min("home").alias("home")), [key]
        )
    nodes = materialize(
        labelled.groupBy("node", "group", "load").agg(F.min("home").alias("home"))
    )
    slice_counts = nodes.groupBy("home").agg(
        F.ceil(F.sum("load") / capacity).alias("slices")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64(F.lit(seed), "node"), "slices"))
    cells = materialize(
        lookup_join(nodes, slice_counts, ["home"]).select(
            "node", "group", cell.alias("cell")
        )
    )
    release(nodes)
    return cells


def _bucket_cells(members: DataFrame, capacity: int) -> DataFrame:
    """Build cells that pair members outside a bucket's largest group with all bucket members."""
    group_sizes = members.groupBy("bucket", "group").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("main")
    )
    probes = (
        lookup_join(members, largest_groups, ["bucket"])
        .filter("`group` != main")
        .drop("main")
    )
    left, right = replicate_to_cells(
        probes, members, ["bucket"], F.col("load"), capacity
    )
    return left.unionByName(right).distinct()


def _find_group_merges(
    cells: DataFrame, node_texts: DataFrame, resemblance: SimilarityOptions
) -> DataFrame:
    """Compare the texts within each cell and map each linked group to its connected component."""
    cell_texts = repartition_across_all_tasks(
        cells.select("cell", "node", "group").join(node_texts, "node"), "cell"
    )
    edges = cell_texts.groupBy("cell").applyInArrow(
        lambda cell: resemblance.link(cell), "a bigint, b bigint"
    )
    return connected_components(edges)


def _cluster_texts(docs: DataFrame, resemblance: SimilarityOptions) -> DataFrame:
    """Cluster the distinct texts and return each one's ``first`` document, ``rows`` and ``group``."""
    texts = _distinct_texts(docs, resemblance)
    groups = texts.withColumn("group", F.col("node"))
    bucket_entries = texts.select("node", "load", F.explode("buckets").alias("bucket"))
    members = materialize(
        _filter_mixed_buckets(bucket_entries, "node").withColumn("group", F.col("node"))
    )
    node_texts = materialize(
        docs.select(_document_key().alias("first"), text_or_empty().alias("text"))
        .join(texts.join(members, "node", "left_semi"), "first")
        .select("node", "buckets", "text")
        .dropDuplicates(["node"])
    )

    for seed in range(NEIGHBOURHOOD_PASSES):
        if members.isEmpty():
            break
        cells = _neighbourhood_cells(members, resemblance.cell_bytes, seed)
        merges = _find_group_merges(cells, node_texts, resemblance)
        groups = relabel(groups, merges, "group")
        relabelled = materialize(
            members.drop("group").join(relabel(cells, merges, "group"), "node")
        )
        release(members, cells)
        members = materialize(
            _filter_mixed_buckets(relabelled, "group", "cell").drop("cell")
        )
        release(relabelled)
    if not members.isEmpty():
        merges = _find_group_merges(
            _bucket_cells(members, resemblance.cell_bytes), node_texts, resemblance
        )
        groups = relabel(groups, merges, "group")

    groups = materialize(groups.select("first", "rows", "group"))
    release(texts, members, node_texts)
    return groups


def _group_representatives(texts: DataFrame) -> DataFrame:
    return texts.groupBy("group").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )


def group_near_duplicates(
    docs: DataFrame, resemblance: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Add ``group_id``, the minimum ``doc_id`` in the row's group, and ``group_size``.

    A document with no duplicates is a group of one. Identical texts always share a group, as do all
    texts with no words. Duplicate rows count separately. Rows that share an id are grouped by their
    own texts, and a group in which no row has an id has a null ``group_id``.
    """
    texts = _cluster_texts(docs, resemblance)
    groups = lookup_join(texts, _group_representatives(texts), ["group"]).selectExpr(
        "first.digest AS key", "leader.doc_id AS group_id", "size AS group_size"
    )
    return with_lookup_fields(
        docs, _document_key()["digest"], groups, lambda group: group
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing one with the lowest id."""
    representatives = _group_representatives(_cluster_texts(docs, resemblance))
    rows = docs.select(_document_key().alias("leader"), F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    return (
        rows.groupBy("leader")
        .agg(canonical_row)
        .join(representatives, "leader")
        .select("row.*")
    )
