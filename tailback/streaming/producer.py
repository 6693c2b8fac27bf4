"""Producer that publishes saved feed responses as keyed messages, one topic per record kind."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.messages import MESSAGE_SCHEMA, decode_messages, encode_feed_records
from tailback.feed.regions import UNKNOWN_REGION, tag_region
from tailback.feed.snapshots import OK, open_snapshots
from tailback.operators.evaluation import spread
from tailback.operators.joins import union_by_name
from tailback.records import KINDS, RecordKind
from tailback.session import settings
from tailback.sinks.append_log import AppendLog
from tailback.sinks.fan_out import Delivery, OutcomeLog, RetryPolicy, Sink, fan_out
from tailback.sinks.stores import FEED_POSITION
from tailback.sources.replay import replay_in_two_phases
from tailback.sources.tables import REGIONS, SNAPSHOTS
from tailback.streaming.runner import start, await_queries
from tailback.workspace import cached, unique_path

TOPIC_SCHEMA = f"{FEED_POSITION}, region_name string, {MESSAGE_SCHEMA}"
RECEIPT_SCHEMA = f"{SNAPSHOTS.schema}, region_name string, status string"
# Keep the last occurrence of a duplicate JSON key. By default the whole object fails to parse.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def open_topics(spark: SparkSession, path: str) -> dict[RecordKind, AppendLog]:
    """Open file-backed topics for running without a broker."""
    return {
        kind: AppendLog(spark, f"{path}/{kind.topic}", TOPIC_SCHEMA) for kind in KINDS
    }


@dataclass
class Producer:
    """Publishes to ``topics`` and stores its checkpoint and audit logs under ``path``.

    Every response is logged in ``receipts`` with its region and status. An unparseable response is
    logged with its raw body and does not block the rest of the batch.
    """

    spark: SparkSession
    path: str
    topics: Mapping[RecordKind, Sink]
    regions: DataFrame | None = None
    policy: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        self.receipts = AppendLog(self.spark, f"{self.path}/receipts", RECEIPT_SCHEMA)
        self.outcomes = OutcomeLog(self.spark, f"{self.path}/outcomes")

    def follow(self, snapshots: DataFrame, every: str | None = None) -> None:
        """Publish responses since the last checkpoint. Keep running if ``every`` is set."""
        await_queries(
            [start(snapshots, self.publish, f"{self.path}/checkpoint", every)]
        )

    def publish(self, snapshots: DataFrame, batch_id: str) -> None:
        """Publish one batch of responses and record the message count for each topic."""
        snapshots = spread(snapshots)
        if self.regions is None:
            tagged_df = snapshots.withColumn("region_name", F.lit(UNKNOWN_REGION))
        else:
            tagged_df = tag_region(snapshots, self.regions)
        rejected_body = F.when(F.col("status") != OK, F.col("body"))
        lineage_columns = ("fetched_at", "snapshot_id", "region_name")
        parsed_df = open_snapshots(tagged_df).withColumn("body", rejected_body)
        with settings(parsed_df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF), cached(
            parsed_df
        ):
            deliveries = [
                Delivery(
                    kind.topic,
                    topic,
                    encode_feed_records(parsed_df, kind, *lineage_columns),
                )
                for kind, topic in self.topics.items()
            ]
            deliveries.append(Delivery("receipts", self.receipts, parsed_df))
            fan_out(deliveries, batch_id, self.outcomes, self.policy)


def publish_feed_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every alert and jam in the saved responses and return the published messages.

    Each message is keyed by record id, and its value holds the known feed fields unchanged.
    """
    out_dir = out_dir or unique_path(spark, "publish_feed_messages")
    topics = open_topics(spark, f"{out_dir}/topics")
    producer = Producer(spark, out_dir, topics, REGIONS.read(spark, data_dir))
    producer.follow(SNAPSHOTS.stream(spark, data_dir))
    return decode_messages(
        union_by_name(topic.read() for topic in topics.values())
    ).select(
        "snapshot_id", "topic", "item_index", "region_name", "msg_key", "msg_value"
    )


def summarize_regions(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Count received responses, rejected responses and per-topic messages for each region."""
    is_accepted = F.col("status") == OK
    return (
        union_by_name([receipts, messages])
        .groupBy("region_name")
        .agg(
            F.count("status").alias("snapshots"),
            F.count_if(~is_accepted).alias("rejected"),
            *(
                F.count_if(F.col("topic") == k.topic).alias(f"{k.name}_messages")
                for k in KINDS
            ),
            F.max(F.when(is_accepted, F.col("fetched_at"))).alias("last_accepted_at"),
        )
    )


def poll_feed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish new responses, restarting the producer midway, and return a summary per region."""
    out_dir = out_dir or unique_path(spark, "poll_feed_stream")
    topics = open_topics(spark, f"{out_dir}/topics")
    producer = Producer(spark, out_dir, topics, REGIONS.read(spark, data_dir))

    def filter_unpublished(snapshots: DataFrame) -> DataFrame:
        return snapshots.join(producer.receipts.read(), "snapshot_id", "left_anti")

    replay_dir = f"{out_dir}/replay"
    for stream in replay_in_two_phases(
        spark, SNAPSHOTS, data_dir, "snapshot_id", replay_dir, filter_unpublished
    ):
        producer.follow(stream)
    messages = union_by_name(topic.read() for topic in topics.values())
    return summarize_regions(producer.receipts.read(), messages)
