"""Replay, backfill and monitor the stored message log."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.messages import (
    MESSAGE_SCHEMA,
    decode_messages,
    encode_stored_records,
    get_invalid_messages,
    parse_messages,
    filter_by_topic,
)
from tailback.functions.json import parse_object, decode_utf8
from tailback.functions.numbers import sum_or_zero
from tailback.functions.times import hour_start
from tailback.operators.evaluation import spread
from tailback.operators.joins import union_by_name
from tailback.operators.ordered import SlicedWindow, lag_value
from tailback.records import INCIDENT, JAM, KINDS, RecordKind, flatten_coords
from tailback.sinks.append_log import AppendLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.replay import split_into_batches
from tailback.sources.tables import MESSAGES, STORED
from tailback.workspace import unique_path


def pending_batches(
    messages: DataFrame, kind: RecordKind, loaded: DataFrame
) -> dict[str, DataFrame]:
    """Parse messages not yet loaded into batches by offset range, keyed by batch id."""
    topic_messages = filter_by_topic(messages, kind)
    pending = topic_messages.join(loaded, ["msg_partition", "msg_offset"], "left_anti")
    load_id = uuid.uuid4().hex
    return {
        f"{load_id}-{index}": parse_messages(batch, kind)
        for index, batch in enumerate(split_into_batches(pending, "msg_offset"))
    }


def append_incident_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the incidents topic into a history table in batches, one typed row per message.

    Reruns append only missing messages. The last batch is delivered twice to simulate a lost
    acknowledgement; writes are idempotent, so it is stored once.
    """
    out_dir = out_dir or unique_path(spark, "append_incident_history")
    schema = f"msg_partition bigint, msg_offset bigint, {INCIDENT.schema}"
    history = AppendLog(spark, f"{out_dir}/history", schema)
    batches = [
        *pending_batches(
            MESSAGES.read(spark, data_dir), INCIDENT, history.read()
        ).items()
    ]
    for batch_id, records in batches + batches[-1:]:
        history.write(records, batch_id)
    return flatten_coords(history.read())


def with_exact_speed(jams: DataFrame) -> DataFrame:
    """Add ``speed_exact`` to parsed jam messages, reparsing only those with a null speed."""
    decimal_speed = parse_object(decode_utf8(F.col("msg_value")), "speedKMH double")[
        "speedKMH"
    ]
    return jams.withColumn(
        "speed_exact", F.coalesce(F.col("speed_kmh").cast("double"), decimal_speed)
    )


def parse_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the jams topic into typed rows, recovering decimal speeds the integer schema drops."""
    messages = spread(filter_by_topic(MESSAGES.read(spark, data_dir), JAM))
    jams = with_exact_speed(parse_messages(messages, JAM))
    return jams.select("msg_partition", "msg_offset", *JAM.columns, "speed_exact")


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be routed, parsed or keyed, and list them with the reason.

    The ``quarantine`` table keeps their keys and values unchanged.
    """
    out_dir = out_dir or unique_path(spark, "quarantine_messages")
    key_columns = ["topic", "msg_partition", "msg_offset"]
    schema = f"{MESSAGES.schema}, reason string"
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine", schema, key=key_columns)
    quarantine.write(get_invalid_messages(spread(MESSAGES.read(spark, data_dir))))
    value_bytes = F.length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine.read().select(*key_columns, "reason", value_bytes)


def republish_keyed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill new topics with one message per row of the keyed tables, and return the messages.

    Reruns replace each topic's contents atomically.
    """
    out_dir = out_dir or unique_path(spark, "republish_keyed_tables")

    def backfill_topic(kind: RecordKind) -> DataFrame:
        topic = KeyedTable(
            spark, f"{out_dir}/{kind.topic}", MESSAGE_SCHEMA, key=["msg_key"]
        )
        topic.replace(encode_stored_records(STORED[kind].read(spark, data_dir), kind))
        return topic.read()

    return decode_messages(union_by_name(map(backfill_topic, KINDS)))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages in each partition."""
    first_missing = F.col("before.msg_offset") + 1
    return (
        SlicedWindow(messages, ["topic", "msg_partition"], ["msg_offset"])
        .apply(messages, before=lag_value(F.struct("msg_offset", "produced_at")))
        .filter(first_missing < F.col("msg_offset"))
        .select(
            "topic",
            "msg_partition",
            first_missing.alias("first_missing"),
            (F.col("msg_offset") - 1).alias("last_missing"),
            (F.col("msg_offset") - first_missing).alias("missing"),
            F.col("before.produced_at").alias("before_at"),
            F.col("produced_at").alias("after_at"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets that the consumer silently skips, with the surrounding timestamps."""
    return find_offset_gaps(MESSAGES.read(spark, data_dir))


def measure_throughput(messages: DataFrame) -> DataFrame:
    """Compute hourly volume per topic and count messages that repeat their key's previous value.

    Values are compared by SHA-256 digest to avoid shuffling full payloads.
    """
    hashed_messages = messages.select(
        "topic",
        "msg_key",
        "msg_offset",
        "msg_partition",
        hour_start("produced_at").alias("hour_start"),
        F.length("msg_value").alias("bytes"),
        F.unhex(F.sha2("msg_value", 256)).alias("digest"),
    )
    is_unchanged = F.col("msg_key").isNotNull() & (
        F.col("digest") == F.col("previous_digest")
    )
    return (
        SlicedWindow(messages, ["topic", "msg_key"], ["msg_offset", "msg_partition"])
        .apply(hashed_messages, previous_digest=lag_value("digest"))
        .groupBy("topic", "hour_start")
        .agg(
            F.count("*").alias("messages"),
            sum_or_zero("bytes").alias("value_bytes"),
            F.count_distinct("msg_key").alias("distinct_keys"),
            F.count_if(is_unchanged).alias("unchanged"),
        )
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes, distinct keys and unchanged messages per topic and hour."""
    return measure_throughput(MESSAGES.read(spark, data_dir))
