"""Per-key state in Spark's state store, so micro-batches use key lookups instead of full scans."""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.joins import union_by_name
from tailback.operators.latest import latest_by
from tailback.sinks.append_log import AppendLog


class KeyedState:
    """One state row per id, read and updated by each micro-batch that contains the id.

    A per-key state function would process all rows of an id in one task. Instead, each micro-batch
    is processed as an ordinary DataFrame and writes its state updates to a directory that feeds
    back into the stream. An update-mode aggregation keeps the row with the greatest ``order`` per
    id and emits it whenever the id appears. A retried batch sees the same state as its first
    attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, order: str):
        self._revisions = AppendLog(spark, path, schema)
        self._order = order
        self._written: deque[str] = deque()

    def recalled_for(self, stream_df: DataFrame) -> DataFrame:
        """Return a state stream covering at least the ids in each micro-batch of ``stream_df``."""
        updates_df = self._revisions.stream(paced=False)
        state_df = updates_df.select("id", self._order, F.struct("*").alias("state"))
        latest_state = F.max_by("state", self._order).alias("state")
        return (
            union_by_name([stream_df.select("id"), state_df])
            .groupBy("id")
            .agg(latest_state)
            .select("state")
            .dropna()
        )

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Upsert the state of the ids in ``df``, effective from the next micro-batch."""
        latest_df = latest_by(
            df.select(*self._revisions.columns), ["id"], [self._order]
        )
        self._revisions.write(latest_df, batch_name)
        if batch_name not in self._written:
            self._written.append(batch_name)
        # The previous batch has committed, so all updates older than its own can be discarded.
        while len(self._written) > 2:
            self._revisions.discard(self._written.popleft())


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        obs_no_codes = batch["obs_no"].dictionary_encode(null_encoding="encode").indices
        yield batch.take(np.unique(obs_no_codes, return_index=True)[1])


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``obs_no``, no matter how late the duplicates arrive.

    Streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated first to limit skew.
    """
    return stream_df.mapInArrow(
        _deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(["obs_no"])
