"""Shared storage for intermediate results and for output without an explicit path."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tailback.folders import Folder
from tailback.session import settings

_CACHE_PLANNING_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailback-"))
    return sc.getCheckpointDir()


def unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in shared storage."""
    return f"{shared_root(spark).rstrip('/')}/tailback/{prefix}-{uuid.uuid4().hex}"


def write_scratch(spark: SparkSession, writer: DataFrameWriter) -> str:
    """Write a table to shared storage and return its path. It is deleted on application exit."""
    path = unique_path(spark, "scratch")
    writer.parquet(path)
    Folder(spark, path).remove_on_exit()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it really is small. The upstream
    shuffle files are cleaned up as soon as the table is written.
    """
    spark = rows.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        path = write_scratch(spark, rows.write)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_PATHS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_PATHS.pop(df, None):
            Folder(df.sparkSession, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    # By default AQE does not coalesce a cached shuffle, so writing it produces many small files.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with _CACHE_PLANNING_LOCK, settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
