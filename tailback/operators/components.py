"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition. Only nodes
that appear in several tasks produce edges for the next iteration. Representatives are chosen by a
hash that changes every iteration, so any graph shrinks geometrically, long chains included. See
Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.chunks import get_max_chunk_rows, map_chunks
from tailback.operators.joins import lookup_join
from tailback.workspace import materialize, release

# Minimum task size as a fraction of a chunk, since tasks with more edges merge more nodes.
MIN_FRACTION = 0.125


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return root


def _local_representatives(edges: pa.Table) -> pa.Table:
    """Map each node to the node with the lowest hash (``ticket``) in its local component."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    node_idx = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_idx] = np.concatenate([edges["ticket"], edges["other_ticket"]])

    hash_order = np.argsort(hashes)
    rank = np.argsort(hash_order)
    src, dst = np.split(rank[node_idx], 2)
    rep_idx = hash_order[_min_component_labels(src, dst, len(hashes))[rank]]
    nodes = endpoints.dictionary
    return pa.table(
        {"node": nodes, "other": nodes.take(rep_idx), "other_ticket": hashes[rep_idx]}
    )


def _contract_graph(
    edges: DataFrame, num_edges: int, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's representative and the remaining edges between representatives."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    num_partitions = math.ceil(
        2 * num_edges / (MIN_FRACTION * get_max_chunk_rows(edges.sparkSession))
    )
    rebalanced = symmetric_edges.hint("rebalance", "node").coalesce(num_partitions)
    hashed = rebalanced.selectExpr(
        "*",
        f"xxhash64({iteration}, node) AS ticket",
        f"xxhash64({iteration}, other) AS other_ticket",
    )
    candidates = materialize(
        map_chunks(hashed, _local_representatives, hashed.drop("ticket").schema)
    )
    min_hash_node = F.min(F.struct("other_ticket", "other"))["other"]
    representatives = materialize(
        candidates.groupBy("node")
        .agg(min_hash_node.alias("component"))
        .coalesce(num_partitions)
    )
    remaining_edges = materialize(
        lookup_join(candidates, representatives, ["node"])
        .filter(F.col("other") != F.col("component"))
        .selectExpr("other AS a", "component AS b")
        .distinct()
        .coalesce(num_partitions)
    )
    release(candidates)
    return representatives, remaining_edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, identified by one member."""
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while num_edges := edges.count():
        representatives, remaining_edges = _contract_graph(
            edges, num_edges, len(contractions)
        )
        contractions.append(representatives)
        release(edges)
        edges = remaining_edges
    if not contractions:
        return edges.toDF("node", "component")
    release(edges)

    components = contractions.pop()
    for representatives in reversed(contractions):
        previous = components
        components = materialize(relabel(representatives, components, "component"))
        release(previous, representatives)
    return components


def relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace node IDs in ``column`` with component IDs; isolated nodes keep their own ID."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup_join(df, labels, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
