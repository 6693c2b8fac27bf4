"""Sinks that write to external stores through their Spark connectors.

Each sink requires its connector on the classpath. Additional connection settings, such as
credentials, come from the Spark configuration as described in the connector's documentation.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.feed.messages import MISSING_KEY
from tailback.records import RecordKind
from tailback.sinks.stores import FEED_POSITION, POSITION


@dataclass(frozen=True)
class ConnectorSink:
    """Converts each batch to the store's schema and appends it through a Spark data source."""

    format: str
    options: Mapping[str, str]
    shape: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame, batch_id: str) -> None:
        self.shape(df).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()


def kafka_topic(servers: str, kind: RecordKind) -> ConnectorSink:
    """Create the producer's Kafka sink. Delivery is at least once: a retried batch is resent.

    The broker assigns offsets in arrival order and keeps each key in one partition, so each key is
    sent by a single task in fetch order. Records without an id overwrite nothing and need no
    ordering, so they are salted across all tasks.
    """

    def prepare(messages: DataFrame) -> DataFrame:
        sort_columns = StructType.fromDDL(FEED_POSITION).names
        salt = F.when(
            F.col("msg_key") == MISSING_KEY.encode(), F.xxhash64(*sort_columns)
        )
        sorted_messages = messages.repartition("msg_key", salt).sortWithinPartitions(
            *sort_columns
        )
        return sorted_messages.selectExpr("msg_key AS key", "msg_value AS value")

    return ConnectorSink(
        "kafka", {"kafka.bootstrap.servers": servers, "topic": kind.topic}, prepare
    )


def elasticsearch_history(nodes: str, index: str, kind: RecordKind) -> ConnectorSink:
    """Create a history index sink. Document ids are message positions, so writes are idempotent."""

    def prepare(records: DataFrame) -> DataFrame:
        position = F.to_json(
            F.struct(*StructType.fromDDL(POSITION).names), {"timeZone": "UTC"}
        )
        fields = [
            F.col(field.column).alias(field.message_name) for field in kind.fields
        ]
        return records.select(position.alias("position"), *fields)

    options = {"es.nodes": nodes, "es.resource": index, "es.mapping.id": "position"}
    return ConnectorSink("org.elasticsearch.spark.sql", options, prepare)


def cassandra_table(keyspace: str, kind: RecordKind) -> ConnectorSink:
    """Create a keyed table sink, lowercasing message field names to match CQL's case folding.

    The message offset is used as the write timestamp, so the latest message wins regardless of
    the order in which tasks write. This requires messages with broker-assigned offsets.
    """

    def prepare(records: DataFrame) -> DataFrame:
        fields = [
            F.col(field.column).alias(field.message_name.lower())
            for field in kind.fields
        ]
        return records.select(*fields, "msg_offset")

    options = {"keyspace": keyspace, "table": kind.topic, "writetime": "msg_offset"}
    return ConnectorSink("org.apache.spark.sql.cassandra", options, prepare)
