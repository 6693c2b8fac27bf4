"""Regular time series over numbered periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.times import slot_number
from tailback.operators.evaluation import repartition_across_all_tasks


def observed_periods(history: DataFrame, period_length: timedelta) -> range:
    """Return the range of period numbers from the first observation to the last, inclusive."""
    period_number = slot_number("observed_at", period_length)
    first, last = history.agg(F.min(period_number), F.max(period_number)).first()
    return range(0) if first is None else range(first, last + 1)


def densify(
    df: DataFrame, keys: Sequence[str], period_col: str, periods: range
) -> DataFrame:
    """Fill gaps so every key has one row per period, with null measures for missing periods.

    The input must have at most one row per key and period, all within ``periods``, so the number
    of periods bounds the rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    row_period = F.col(period_col)
    fill_ranges = repartition_across_all_tasks(df, *keys).withColumns(
        {
            "_from": F.when(
                F.lag(row_period).over(window).isNull(), periods.start
            ).otherwise(row_period),
            "_to": F.coalesce(F.lead(row_period).over(window), F.lit(periods.stop)) - 1,
        }
    )
    measures = [
        F.when(F.col("_period") == row_period, F.col(name)).alias(name)
        for name in df.columns
        if name not in (*keys, period_col)
    ]
    return fill_ranges.withColumn(
        "_period", F.explode(F.sequence("_from", "_to"))
    ).select(*keys, F.col("_period").alias(period_col), *measures)
