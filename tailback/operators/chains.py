"""Follow parent links to their roots."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.chunks import map_chunks
from tailback.operators.joins import lookup_join
from tailback.workspace import materialize, release


def _compress_paths_locally(links: pa.Table) -> pa.Table:
    """Point each link at the furthest ancestor reachable through the links in this chunk."""
    row_idx = np.arange(len(links))
    parent_idx = (
        pc.index_in(links["ancestor"], links["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    ancestor_idx = np.where(parent_idx < 0, row_idx, parent_idx)
    hops = (ancestor_idx != row_idx).astype(np.int64)
    while not np.array_equal(next_idx := ancestor_idx[ancestor_idx], ancestor_idx):
        hops = hops + hops[ancestor_idx]
        ancestor_idx = next_idx
    ancestor_links = links.take(ancestor_idx)
    return pa.table(
        {
            "id": links["id"],
            "parent_id": links["parent_id"],
            "ancestor": ancestor_links["ancestor"],
            "hops": pc.add(ancestor_links["hops"], hops),
            "at_root": ancestor_links["at_root"],
        }
    )


def _jump_pointers(links: DataFrame, ancestor_links: DataFrame) -> DataFrame:
    """Extend each link by its ancestor's link, if ``ancestor_links`` contains one."""
    lookup = ancestor_links.select(
        F.col("id").alias("ancestor"),
        F.struct("ancestor", "hops", "at_root").alias("onward"),
    )
    return lookup_join(links, lookup, ["ancestor"]).selectExpr(
        "id",
        "parent_id",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.at_root, at_root) AS at_root",
    )


def find_roots(forest: DataFrame, locality: Sequence[str]) -> DataFrame:
    """Add ``root_id`` and the distance to it, ``hops``, to a forest of ``(id, parent_id)`` rows.

    Every parent must have a row, and there must be no cycles. Rows are first range-partitioned by
    ``locality``, columns that tend to co-locate a node with its parent, and paths are compressed
    within each partition. The few boundary nodes where paths cross partitions are then resolved by
    pointer jumping, in a number of iterations logarithmic in the number of partitions.
    """
    links = (
        forest.repartitionByRange(*locality, "id")
        .sortWithinPartitions(*locality, "id")
        .selectExpr(
            "id",
            "parent_id",
            "coalesce(parent_id, id) AS ancestor",
            "CAST(parent_id IS NOT NULL AS bigint) AS hops",
            "parent_id IS NULL AS at_root",
        )
    )
    links = materialize(map_chunks(links, _compress_paths_locally, links.schema))
    unresolved = links.filter("NOT at_root")
    if not unresolved.isEmpty():
        boundary_ids = unresolved.select(F.col("ancestor").alias("id")).distinct()
        boundary_links = materialize(links.join(boundary_ids, "id", "left_semi"))
        for _ in range(boundary_links.count().bit_length()):
            if boundary_links.filter("NOT at_root").isEmpty():
                break
            previous = boundary_links
            boundary_links = materialize(_jump_pointers(boundary_links, boundary_links))
            release(previous)
        links = _jump_pointers(links, boundary_links)
    return links.select("id", "parent_id", F.col("ancestor").alias("root_id"), "hops")
