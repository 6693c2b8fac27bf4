"""Joins that handle heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.evaluation import repartition_across_all_tasks
from tailback.operators.ordered import SlicedWindow, last_non_null
from tailback.workspace import materialize

BLOCK_ROWS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join
    come directly from a shuffle, which a table just aggregated by that key does not. Wrapping the
    join keys in a struct forces a separate shuffle. Spark broadcasts the table instead if its
    runtime size is small enough.
    """
    join_key = F.struct(*keys).alias("_lookup")
    value_cols = [name for name in table.columns if name not in keys]
    return (
        df.select("*", join_key)
        .join(table.select(join_key, *value_cols), "_lookup", how)
        .drop("_lookup")
    )


def replicate_to_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    weight: Column,
    block_capacity: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows so that each left-right pair for a key shares exactly one bounded ``cell``.

    Each side of a key is hashed into blocks whose integer row weights sum to about
    ``block_capacity``. A cell holds one block from each side. Keys present on only one side are
    dropped, and a key that fits in one block per side is not replicated. Both sides are read twice.
    """
    sides = {"_left": left, "_right": right}
    weights = union_by_name(
        df.select(*keys, weight.alias(side)) for side, df in sides.items()
    )
    count_exprs = [F.ceil(F.sum(side) / block_capacity).alias(side) for side in sides]
    block_counts = weights.groupBy(*keys).agg(*count_exprs).dropna(subset=list(sides))

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        columns = sides[this_side].columns
        return (
            lookup_join(sides[this_side], block_counts, keys, "inner")
            .withColumn(this_side, F.pmod(F.xxhash64(*columns), this_side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .select(*columns, F.struct(*keys, *sides).alias("cell"))
        )

    return salt_and_replicate("_left", "_right"), salt_and_replicate("_right", "_left")


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, distributing keys that are skewed on both sides across all tasks.

    AQE detects skew by input size, so it would leave such a key in a single task.
    """
    replicated = replicate_to_cells(left, right, keys, F.lit(1), BLOCK_ROWS)
    left, right = (repartition_across_all_tasks(side, "cell") for side in replicated)
    return left.join(right.drop(*keys), "cell").drop("cell")


def filter_to_key_range(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``df`` before a join to the min-max range of an integer column in ``reference_df``.

    The bounds become literals, so predicate pushdown skips Parquet files outside the range.
    """
    min_key, max_key = reference_df.agg(F.min(column), F.max(column)).first()
    return df.filter(F.col(column).between(F.lit(min_key), F.lit(max_key)))


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    probe_id: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each probe to the latest fact for its key as of its time, in the struct column ``fact``.

    There must be at most one fact per key and time. Probes and facts are unioned into one sorted
    timeline and facts are forward-filled, which avoids a many-to-many join. ``probe_id`` lets
    probes with the same time be split across tasks. The probes are read more than once.
    """
    payload = F.struct(*(name for name in facts.columns if name not in keys))
    tiebreaker = F.lit(1 if strictly_before else -1).alias("_turn")
    fact_rows = facts.select(*keys, time, tiebreaker, payload.alias("_fact"))
    timeline = union_by_name(
        [probes.withColumn("_turn", F.lit(0)), materialize(fact_rows)]
    )
    window = SlicedWindow(timeline, keys, [time, "_turn", probe_id])
    forward_filled = window.apply(timeline, fact=last_non_null("_fact"))
    return forward_filled.filter(F.col("_turn") == 0).select(*probes.columns, "fact")
