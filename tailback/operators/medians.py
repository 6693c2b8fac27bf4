"""Exact medians from value counts.

Spark's built-in exact median holds all distinct values of a group in one task's memory. This module
counts values first and locates the median with a cumulative sum, which can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.ordered import SlicedWindow, partition_sum, running_sum
from tailback.workspace import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggs: Column
) -> DataFrame:
    """Return one row per key and value, with its count as ``weight`` (0 for null) and ``aggs``."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count(value_col).alias("weight"), *aggs)
    )


def weighted_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggs: Column
) -> DataFrame:
    """Compute the median of ``value_col`` per key, weighted by ``weight``, along with ``aggs``.

    An even number of values gives the mean of the middle two. A key with no values gives null.
    """
    with_totals = SlicedWindow(counts, keys, [value_col]).apply(
        counts, _through=running_sum("weight"), _total=partition_sum("weight")
    )
    cumulative = F.col("_through")
    total = F.col("_total")
    is_middle = (2 * cumulative >= total) & (
        2 * (cumulative - F.col("weight")) <= total
    )
    middle = F.when(is_middle, F.col(value_col).cast("double"))
    return with_totals.groupBy(*keys).agg(
        ((F.min(middle) + F.max(middle)) / 2).alias(output_col), *aggs
    )
