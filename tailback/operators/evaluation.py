"""Helpers to avoid recomputing expensive expressions and to control parallelism and task size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.tailback.taskRows"
TASK_ROWS = 500_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters and uses.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would
    parse a document several times. Spark does not inline the output of a generator.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def repartition_across_all_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks to sort ``row_count`` rows within the per-task limit."""
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a sort, scaling partitions with the estimated ``row_count``.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by their
    compressed size, which is a fraction of the memory needed to sort them. Data that fits in one
    task per core is left for Spark to shuffle.
    """
    spark = df.sparkSession
    required_tasks = required_task_count(spark, row_count)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df
    return df.repartition(max(required_tasks, shuffle_partitions), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores; return larger scans unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
