"""Exact co-occurrence counts for pairs of items that frequently share time slots.

A self-join on slot would be quadratic in the busiest slots, and so would a running count for every
co-occurring pair. Three optimizations avoid that without missing a pair:

* Items below the minimum support cannot be in a frequent pair, so they are pruned first.
* Slots are packed into 64-bit masks, so one comparison counts up to 64 co-occurrences.
* A group's items are hashed into blocks, and each block pair goes to one cell with all its masks.
  A pair's count is complete within its cell, so only frequent pairs are emitted as rows.

The number of comparisons is still quadratic in a group's frequent items, but growth adds cells and
tasks rather than increasing their size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.operators.joins import lookup_join
from tailback.workspace import materialize

WORD_BITS = 64
BLOCK_SIZE = 512
BLOCKS_PER_TASK = 128

_CELL_KEYS = ("group", "low_block", "high_block")


def _assign_slot_bits(
    occurrences: DataFrame, min_slots: int, min_percent: int
) -> DataFrame:
    """Assign each slot in a group a ``bit`` index and the group's minimum support, ``needed``.

    The windows run over one row per slot, so their size is bounded by the time range.
    """
    group_window = Window.partitionBy("group")
    relative_min_slots = F.ceil(F.col("group_slots") * min_percent / 100)
    return (
        occurrences.select("group", "slot")
        .distinct()
        .withColumn("group_slots", F.count("*").over(group_window))
        .withColumn("bit", F.row_number().over(group_window.orderBy("slot")) - 1)
        .withColumn("needed", F.greatest(relative_min_slots, F.lit(max(min_slots, 1))))
    )


def _frequent_items(occurrences: DataFrame, slot_bits: DataFrame) -> DataFrame:
    """Return each frequent item's ``slots`` count and sparse bitmap (``words`` and ``masks``)."""
    mask = F.expr(f"bit_or(shiftleft(1L, CAST(bit % {WORD_BITS} AS int)))").alias(
        "mask"
    )
    # Aggregate these columns: as grouping keys, they would let filter pushdown turn the lookup
    # into an inner join that broadcasts ``occurrences``.
    group_aggs = [F.max(name).alias(name) for name in ("group_slots", "needed")]
    return (
        lookup_join(occurrences, slot_bits, ["group", "slot"])
        .groupBy(
            "group", "item", F.expr(f"CAST(bit div {WORD_BITS} AS int)").alias("word")
        )
        .agg(*group_aggs, mask)
        .groupBy("group", "item")
        .agg(
            *group_aggs,
            F.sum(F.bit_count("mask")).alias("slots"),
            F.collect_list(F.struct("word", "mask")).alias("used"),
        )
        .filter("slots >= needed AND group IS NOT NULL AND item IS NOT NULL")
        .withColumns({"words": F.col("used.word"), "masks": F.col("used.mask")})
        .drop("used")
    )


def _replicate_to_block_pairs(items: DataFrame) -> DataFrame:
    """Replicate items into one cell per pair of blocks in a group, including self-pairs."""
    group_sizes = (
        items.groupBy("group")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / BLOCK_SIZE))
    )
    num_replicas = (
        group_sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0
    )
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_replicas / (BLOCKS_PER_TASK * BLOCK_SIZE)), num_cores
    )
    return (
        lookup_join(items, group_sizes.drop("count"), ["group"])
        .repartition(num_partitions, "group", "item")
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
        .repartition(num_partitions, *_CELL_KEYS)
    )


def _find_pairs_in_cell(cell: pa.Table) -> pa.Table:
    """Return the frequent pairs across a cell's two blocks, or within its single block."""
    low, high, min_support = (
        cell[name][0].as_py() for name in ("low_block", "high_block", "needed")
    )
    left_rows, right_rows = (
        np.flatnonzero(cell["block"].to_numpy() == block) for block in (low, high)
    )
    words = cell["words"].combine_chunks()
    unique_words, word_idx = np.unique(words.flatten().to_numpy(), return_inverse=True)
    row_idx = pc.list_parent_indices(words).to_numpy()
    masks = np.zeros((len(unique_words), len(cell)), np.uint64)
    masks[word_idx, row_idx] = pc.list_flatten(cell["masks"]).to_numpy().view(np.uint64)

    pair_counts = np.zeros((len(left_rows), len(right_rows)), np.int32)
    for word_masks in masks:
        pair_counts += np.bitwise_count(
            word_masks[left_rows, None] & word_masks[right_rows]
        )
    is_frequent = pair_counts >= min_support
    left_idx, right_idx = np.nonzero(
        np.triu(is_frequent, 1) if low == high else is_frequent
    )

    item_structs = cell.select(["item", "slots"]).to_struct_array()
    return (
        cell.select(["group", "group_slots"])
        .take(left_rows[left_idx])
        .append_column("one", item_structs.take(left_rows[left_idx]))
        .append_column("other", item_structs.take(right_rows[right_idx]))
        .append_column(
            "slots_both", pa.array(pair_counts[left_idx, right_idx], pa.int64())
        )
    )


def frequent_pairs(df: DataFrame, min_slots: int, min_percent: int) -> DataFrame:
    """Find frequently co-occurring item pairs per group from ``(group, item, slot)`` rows.

    A pair must share at least ``min_slots`` slots and at least ``min_percent`` of ``group_slots``,
    the number of slots in which any item of its group occurs. ``item_a`` sorts before ``item_b``;
    ``slots_a``, ``slots_b`` and ``slots_both`` are their individual and shared slot counts.
    """
    occurrences = materialize(df.distinct())
    items = materialize(
        _frequent_items(
            occurrences, _assign_slot_bits(occurrences, min_slots, min_percent)
        )
    )
    item_structs = (f"struct(item, slots) AS {name}" for name in ("one", "other"))
    schema = items.selectExpr(
        "group", "group_slots", *item_structs, "slots AS slots_both"
    ).schema
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return (
        _replicate_to_block_pairs(items)
        .groupBy(*_CELL_KEYS)
        .applyInArrow(_find_pairs_in_cell, schema)
        .select(
            "group",
            "group_slots",
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            first["slots"].alias("slots_a"),
            second["slots"].alias("slots_b"),
            "slots_both",
        )
    )
