"""Deduplicate and aggregate repeated observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.records import AXES, flatten_coords


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` for each key; nulls rank lowest.

    Uses an aggregation, so each task reduces a key to one row before the shuffle.
    """
    if not order:
        return df.dropDuplicates(list(keys))
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(*df.columns)
    )


def current(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``obs_no`` and the given columns of each record's last ingested observation."""
    with_id = history.filter(F.col("id").isNotNull()).select("id", "obs_no", *columns)
    return latest_by(with_id, ["id"], ["obs_no"])


def current_with_coords(history: DataFrame, *columns: str) -> DataFrame:
    """Like ``current``, but also return each incident's ``longitude`` and ``latitude``."""
    return current(flatten_coords(history), *AXES, *columns)


def observations(history: DataFrame, *columns: str) -> DataFrame:
    """Select ``obs_no`` and the given columns, dropping duplicates caused by restarts."""
    return history.select("obs_no", *columns).distinct()


def aggregate_per_record(history: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row per ``id`` with ``first_seen``, ``last_seen`` and the given aggregates."""
    return (
        history.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            *aggs,
        )
    )


def last_values(*columns: str) -> list[Column]:
    """Build aggregates that take each column from the last ingested observation, even if null."""
    return [F.max_by(name, "obs_no").alias(name) for name in columns]


def first_values(*columns: str) -> list[Column]:
    """Build aggregates that take each column from the earliest observation, even if null."""
    return [
        F.min_by(name, F.struct("observed_at", "obs_no")).alias(name)
        for name in columns
    ]
