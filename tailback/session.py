"""Spark session defaults, temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "tailback",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streams and repeated jobs reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The defaults do not affect job results."""
    builder = SparkSession.builder.config(map={**DEFAULTS, **(overrides or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Settings already at the requested value are skipped, so overlapping blocks cannot leak them.
    """
    existing = {name: spark.conf.get(name, None) for name in values}
    to_restore = {
        name: value for name, value in existing.items() if value != values[name]
    }
    for name in to_restore:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def map_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to all items concurrently, so independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
