"""Consumer that streams each topic into a history table, a keyed table and a rejects table.

Every row carries its message's log position, and the keyed table keeps the highest per key. The
final contents of the stores are therefore independent of batch boundaries and batch order.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.messages import parse_messages, filter_by_topic
from tailback.operators.evaluation import spread
from tailback.operators.joins import union_by_name
from tailback.records import (
    INCIDENT,
    JAM,
    KINDS,
    RecordKind,
    coords_to_map,
    flatten_coords,
)
from tailback.sinks.fan_out import Delivery, RetryPolicy, fan_out
from tailback.sinks.stores import FlowStores, as_observations, open_stores, restore
from tailback.sources.tables import MESSAGES, SNAPSHOTS, STORED
from tailback.streaming.producer import Producer, open_topics
from tailback.streaming.runner import start, await_queries
from tailback.workspace import cached, unique_path

MessageSource = Callable[[RecordKind], DataFrame]


def store_batch(
    kind: RecordKind,
    stores: FlowStores,
    policy: RetryPolicy,
    messages: DataFrame,
    batch: str,
) -> None:
    """Parse messages once, append all to history, upsert valid ones and store the rejects."""
    parsed_df = as_observations(parse_messages(spread(messages), kind))
    is_rejected = F.col("reason").isNotNull()
    raw_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "msg_value")
    }
    with cached(parsed_df.withColumns(raw_columns)) as records:
        deliveries = [
            Delivery("history", stores.history, records),
            Delivery(
                "keyed", stores.keyed, coords_to_map(records.filter(~is_rejected))
            ),
            Delivery("rejects", stores.rejects, records.filter(is_rejected)),
        ]
        fan_out(deliveries, batch, stores.outcomes, policy)


def consume(
    source: MessageSource,
    stores: Mapping[RecordKind, FlowStores],
    checkpoint_dir: str,
    every: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Run one streaming query per record kind concurrently, each with its own checkpoint.

    ``source`` returns the message stream for a kind; messages on other topics are ignored. Returns
    once all available input is processed, or runs until interrupted if the trigger interval
    ``every`` is set. If one query fails, all are stopped and its error is raised.
    """
    await_queries(
        start(
            filter_by_topic(source(kind), kind),
            partial(store_batch, kind, topic_stores, policy),
            f"{checkpoint_dir}/{kind.topic}",
            every,
        )
        for kind, topic_stores in stores.items()
    )


def _ingest_log(
    spark: SparkSession, data_dir: str, out_dir: str, *kinds: RecordKind
) -> dict[RecordKind, FlowStores]:
    """Seed the keyed tables from the saved rows, then ingest the stored message log."""
    stores = {kind: open_stores(spark, f"{out_dir}/stores", kind) for kind in kinds}
    for kind in kinds:
        restore(stores[kind].keyed, STORED[kind].read(spark, data_dir))
    consume(
        lambda _: MESSAGES.stream(spark, data_dir), stores, f"{out_dir}/checkpoints"
    )
    return stores


def ingest_incident_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the incidents topic into its stores and return the keyed incident table."""
    out_dir = out_dir or unique_path(spark, "ingest_incident_stream")
    stores = _ingest_log(spark, data_dir, out_dir, INCIDENT)
    return flatten_coords(stores[INCIDENT].keyed.read().select(*INCIDENT.columns))


def ingest_jam_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the jams topic into its stores and return the keyed jam table."""
    out_dir = out_dir or unique_path(spark, "ingest_jam_stream")
    return (
        _ingest_log(spark, data_dir, out_dir, JAM)[JAM]
        .keyed.read()
        .select(*JAM.columns)
    )


def summarize_ingestion(stores: FlowStores, seed_df: DataFrame) -> DataFrame:
    """Return one row with each store's row count and the number of inserted and replaced ids."""
    seed_ids = seed_df.select("id", F.lit(True).alias("was_saved"))
    store_dfs = {
        "history_rows": stores.history.read().select(),
        "rejected_rows": stores.rejects.read().select(),
        "keyed_rows": stores.keyed.read().join(seed_ids, "id", "left"),
    }
    is_from_message = F.col("msg_offset").isNotNull()
    return union_by_name(
        df.withColumn("store", F.lit(name)) for name, df in store_dfs.items()
    ).agg(
        *(F.count_if(F.col("store") == name).alias(name) for name in store_dfs),
        F.count_if(is_from_message & F.col("was_saved").isNull()).alias("inserted_ids"),
        F.count_if(is_from_message & F.col("was_saved")).alias("replaced_ids"),
    )


def run_traffic_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incidents and jams concurrently and return reconciliation counts per topic."""
    out_dir = out_dir or unique_path(spark, "run_traffic_ingest")
    return union_by_name(
        summarize_ingestion(stores, STORED[kind].read(spark, data_dir)).select(
            F.lit(kind.topic).alias("topic"), "*"
        )
        for kind, stores in _ingest_log(spark, data_dir, out_dir, *KINDS).items()
    )


def count_by_city(stores: Mapping[RecordKind, FlowStores]) -> DataFrame:
    """Count current records and their observations by kind, city and incident type."""
    records = union_by_name(
        topic_stores.keyed.read()
        .join(topic_stores.history.read().groupBy("id").count(), "id")
        .withColumn("kind", F.lit(kind.name))
        for kind, topic_stores in stores.items()
    )
    return records.groupBy("kind", "city", "incident_type").agg(
        F.count("*").alias("records"), F.sum("count").alias("observations")
    )


def feed_to_city_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from raw responses through topics and stores to city counts."""
    out_dir = out_dir or unique_path(spark, "feed_to_city_counts")
    topics = open_topics(spark, f"{out_dir}/topics")
    stores = {kind: open_stores(spark, f"{out_dir}/stores", kind) for kind in KINDS}
    Producer(spark, f"{out_dir}/producer", topics).follow(
        SNAPSHOTS.stream(spark, data_dir)
    )
    consume(lambda kind: topics[kind].stream(), stores, f"{out_dir}/checkpoints")
    return count_by_city(stores)
