"""Write one batch to multiple stores without a shared transaction."""

import json
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.folders import Folder
from tailback.operators.joins import union_by_name

logger = logging.getLogger(__name__)


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch. A failed write is retried with the same rows and batch id."""


class Delivery(NamedTuple):
    store: str
    sink: Sink
    rows: DataFrame


class Outcome(NamedTuple):
    batch: str
    store: str
    attempt: int
    delivered_rows: int
    error: str | None


class DeliveryError(RuntimeError):
    """Raised when a batch cannot be written to a store within the allowed attempts."""


@dataclass(frozen=True)
class RetryPolicy:
    """The attempt limit, exponential backoff and failure handling for writes to a store.

    By default the batch fails once retries are exhausted, so a stream keeps its offsets and replays
    the batch on restart. With ``skip_failed`` the stream continues and that store misses the batch.
    """

    attempts: int = 4
    first_pause_s: float = 0.25
    skip_failed: bool = False


class OutcomeLog:
    """A JSON log of every attempt to write a batch to a store."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).create()

    def record(self, outcomes: Sequence[Outcome]) -> None:
        lines = "".join(json.dumps(outcome._asdict()) + "\n" for outcome in outcomes)
        self._folder.add_text_file(f"{uuid.uuid4().hex}.json", lines)

    def read(self) -> DataFrame:
        schema = "batch string, store string, attempt int, delivered_rows bigint, error string"
        return self._folder.spark.read.schema(schema).json(self._folder.path)


def _attempt_delivery(delivery: Delivery, batch_id: str, attempt: int) -> str | None:
    """Write to one store and return the error message, or ``None`` on success."""
    try:
        delivery.sink.write(delivery.rows, batch_id)
    except Exception as error:
        logger.warning(
            "batch %s: %s failed on try %d: %s",
            batch_id,
            delivery.store,
            attempt,
            error,
        )
        return f"{type(error).__name__}: {error}"
    logger.info("batch %s: delivered to %s", batch_id, delivery.store)
    return None


def _count_rows(deliveries: Sequence[Delivery]) -> dict[str, int]:
    """Count the rows for each store in a single Spark job."""
    stores = union_by_name(
        df.select(F.lit(store).alias("store")) for store, _, df in deliveries
    )
    return dict(stores.groupBy("store").count().collect())


def fan_out(
    deliveries: Sequence[Delivery], batch_id: str, log: OutcomeLog, policy: RetryPolicy
) -> None:
    """Write to each store sequentially, continuing past failures, then retry the failed stores."""
    row_counts = None
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.first_pause_s * 2 ** (attempt - 2))
        results = {
            delivery.store: _attempt_delivery(delivery, batch_id, attempt)
            for delivery in deliveries
        }
        row_counts = _count_rows(deliveries) if row_counts is None else row_counts
        outcomes = [
            Outcome(
                batch_id,
                store,
                attempt,
                0 if error else row_counts.get(store, 0),
                error,
            )
            for store, error in results.items()
        ]
        log.record(outcomes)
        errors = {outcome.store: outcome.error for outcome in outcomes if outcome.error}
        if not errors:
            return
        deliveries = [delivery for delivery in deliveries if delivery.store in errors]
    if not policy.skip_failed:
        raise DeliveryError(f"batch {batch_id} was not stored: {errors}")
