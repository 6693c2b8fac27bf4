"""Recovery drills that run the consumer through restarts and injected failures.

Use them to validate new storage. They return the stored data, which should match a normal run.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.joins import union_by_name
from tailback.records import INCIDENT, JAM, KINDS, TOPICS
from tailback.sinks.fan_out import Sink
from tailback.sinks.stores import FlowStores, open_stores
from tailback.sources.replay import replay_in_two_phases
from tailback.sources.tables import MESSAGES
from tailback.streaming.consumer import consume
from tailback.workspace import unique_path


class FailingSink:
    """Sink wrapper that fails the first ``failures`` writes."""

    def __init__(self, sink: Sink, failures: int = 1):
        self._sink = sink
        self._failures = failures

    def write(self, df: DataFrame, batch_id: str) -> None:
        if self._failures:
            self._failures -= 1
            raise ConnectionError("store made unavailable for a drill")
        self._sink.write(df, batch_id)


def mark_current_messages(stores: FlowStores) -> DataFrame:
    """Return every message in the history, flagging those that are current in the keyed table."""
    join_keys = ["msg_partition", "msg_offset"]
    current_df = stores.keyed.read().select(*join_keys, F.lit(True).alias("is_current"))
    return (
        stores.history.read()
        .select(*join_keys, "id")
        .join(current_df, join_keys, "left")
        .fillna(False)
    )


def resume_traffic_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the consumer partway through the log, resume it, then restart it with no new input."""
    out_dir = out_dir or unique_path(spark, "resume_traffic_ingest")
    stores = {kind: open_stores(spark, f"{out_dir}/stores", kind) for kind in KINDS}

    def run_consumer(messages: DataFrame) -> None:
        consume(lambda _: messages, stores, f"{out_dir}/checkpoints")

    def filter_unconsumed(messages: DataFrame) -> DataFrame:
        consumed_df = union_by_name(
            stores[kind].history.read().withColumn("topic", F.lit(kind.topic))
            for kind in KINDS
        )
        subscribed_df = messages.filter(F.col("topic").isin(*TOPICS))
        return subscribed_df.join(
            consumed_df, ["topic", "msg_partition", "msg_offset"], "left_anti"
        )

    replay_dir = f"{out_dir}/replay"
    for stream in replay_in_two_phases(
        spark, MESSAGES, data_dir, "msg_offset", replay_dir, filter_unconsumed
    ):
        run_consumer(stream)
    run_consumer(stream)
    return union_by_name(
        mark_current_messages(stores[kind]).select(
            F.lit(kind.topic).alias("topic"), "*"
        )
        for kind in KINDS
    )


def summarize_ids(stores: FlowStores) -> DataFrame:
    """Return each id's history row count and its message partition and offset in the keyed table."""
    current_df = stores.keyed.read().selectExpr(
        "id", "msg_offset AS kept_offset", "msg_partition AS kept_partition"
    )
    counts = stores.history.read().groupBy("id").agg(F.count("*").alias("history_rows"))
    return counts.join(current_df, "id", "left")


def ingest_through_sink_failure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the log while one history write and one keyed table write fail and are retried."""
    out_dir = out_dir or unique_path(spark, "ingest_through_sink_failure")
    stores = {kind: open_stores(spark, f"{out_dir}/stores", kind) for kind in KINDS}
    failing_stores = {
        INCIDENT: replace(
            stores[INCIDENT], history=FailingSink(stores[INCIDENT].history)
        ),
        JAM: replace(stores[JAM], keyed=FailingSink(stores[JAM].keyed)),
    }
    consume(
        lambda _: MESSAGES.stream(spark, data_dir),
        failing_stores,
        f"{out_dir}/checkpoints",
    )
    return union_by_name(
        summarize_ids(stores[kind]).select(F.lit(kind.topic).alias("topic"), "*")
        for kind in KINDS
    )
