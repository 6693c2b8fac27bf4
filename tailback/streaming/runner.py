"""Start and monitor checkpointed streaming queries."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.operators.joins import union_by_name
from tailback.session import map_concurrently, settings
from tailback.sinks.fan_out import Sink
from tailback.streaming.state import KeyedState
from tailback.workspace import cached

BatchHandler = Callable[[DataFrame, str], None]

_AQE_SETTING = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.05


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset session configs that are fixed for the lifetime of a stream."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and a name stable across retries.

    The query processes the available input and stops, or keeps running if ``every`` is a trigger
    interval such as ``"15 seconds"``. Batch ids start at 0 in every checkpoint, so the batch name
    includes the query id to avoid collisions with batches from an earlier checkpoint.
    """
    spark = stream_df.sparkSession
    aqe_enabled = spark.conf.get(_AQE_SETTING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable AQE. Restore it, since the handler runs ordinary batch queries.
        with settings(batch_df.sparkSession, {_AQE_SETTING: aqe_enabled}):
            handler(batch_df, f"{query_id}-{batch_id:09d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with settings(spark, _stream_defaults(spark)):
        return writer.start(checkpointLocation=checkpoint_dir)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On a failure or interrupt, stop them all and raise."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            # Poll from Python instead of blocking in the JVM so that interrupts propagate cleanly.
            time.sleep(_POLL_SECONDS)
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)


def write_concurrently(outputs: Mapping[Sink, DataFrame], batch_name: str) -> None:
    """Write to several sinks concurrently. All writes finish before any failure is raised."""
    spark = next(iter(outputs.values())).sparkSession
    map_concurrently(
        spark, lambda sink: sink.write(outputs[sink], batch_name), list(outputs)
    )


class LiveView(ABC):
    """A materialized view maintained by a stream. Output and checkpoint share one directory."""

    mode = "append"
    # Whether ``prepare`` uses Spark's stateful operators.
    stateful = False

    def __init__(self, path: str):
        self._checkpoint_dir = f"{path}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch to the view. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the latest micro-batch."""

    def follow(self, stream_df: DataFrame, every: str | None = None) -> Self:
        """Process new input since the last checkpoint. Keep running if ``every`` is set."""
        df = self.prepare(stream_df)
        await_queries([start(df, self._apply, self._checkpoint_dir, every, self.mode)])
        return self

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self.stateful:
            self.update(batch_df, batch_name)
            return
        # Stateful operators must run in full to commit their state, even if a sink skips the batch.
        with cached(batch_df):
            if batch_df.count():
                self.update(batch_df, batch_name)


class StatefulView(ABC):
    """A live view that receives each micro-batch with the ``state`` of only that batch's ids."""

    state: KeyedState

    def __init__(self, path: str):
        self._checkpoint_dir = f"{path}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``update``."""

    def tracked(self, stream_df: DataFrame) -> DataFrame:
        """Return a stream containing every ``id`` whose state must be looked up."""
        return self.prepare(stream_df)

    @abstractmethod
    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch, given the previous state of its ids. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the latest micro-batch."""

    def follow(self, stream_df: DataFrame, every: str | None = None) -> Self:
        """Process new input since the last checkpoint. Keep running if ``every`` is set."""
        df = self._with_state(stream_df)
        # An availableNow trigger lists its input only once, so it would miss the state updates.
        query = start(
            df, self._apply, self._checkpoint_dir, every or "0 seconds", "update"
        )
        if not every:
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        await_queries([query])
        return self

    def follow_replay(self, steps: Iterable[DataFrame]) -> Self:
        """Process the steps of a ``replay``.

        Each step is a single micro-batch, so its state updates can be read with the next step and
        need no micro-batch of their own.
        """
        for stream_df in steps:
            df = self._with_state(stream_df)
            await_queries([start(df, self._apply, self._checkpoint_dir, mode="update")])
        return self

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        incoming_df = self.prepare(stream_df).select(F.struct("*").alias("arrival"))
        return union_by_name(
            [incoming_df, self.state.recalled_for(self.tracked(stream_df))]
        )

    def _apply(self, df: DataFrame, batch_name: str) -> None:
        with cached(df):
            batch_df = df.filter("arrival IS NOT NULL").select("arrival.*")
            if batch_df.count():
                emitted_df = df.filter("state IS NOT NULL").select("state.*")
                state_df = emitted_df.join(
                    batch_df.select("id").distinct(), "id", "left_semi"
                )
                self.update(batch_df, state_df, batch_name)
