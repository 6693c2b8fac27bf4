"""Top-N selection, ranking and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit within each task before the shuffle, so a large group shuffles
    at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add a rank (1 plus the number of rows with a greater count) without sorting the rows.

    Counts that sum to N have fewer than sqrt(2N) distinct values, about a million for a trillion
    records. Only those distinct values are ranked and broadcast.
    """
    window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = F.coalesce(F.sum("_equals").over(window), F.lit(0))
    frequencies = df.groupBy(count_col).agg(F.count("*").alias("_equals"))
    ranks = frequencies.select(count_col, (preceding_rows + 1).alias(rank_col))
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, rank_col)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a 1-based global row number column; ``order`` must have no ties.

    Rows are range-partitioned and each partition is sorted by its own task. Only the partition
    sizes are accumulated in a single task and broadcast.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_OFFSET_BITS))
    partition_sizes = indexed.groupBy("_range").count()
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = partition_sizes.select("_range", (preceding_rows + 1).alias("_start"))
    row_number = F.col("_start") + F.col("_place") % 2**_ROW_OFFSET_BITS
    return indexed.join(F.broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )
