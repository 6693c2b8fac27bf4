"""Serialize records to keyed JSON messages and parse them back.

All transformations are row-wise, so they support both batch and streaming and never shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.feed.snapshots import explode_records
from tailback.functions.json import (
    parse_object,
    read_variant_members,
    decode_utf8,
    write_object,
)
from tailback.operators.evaluation import with_column_evaluated_once
from tailback.records import AXES, TOPICS, RecordKind

MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary"
# Fallback message key for records without an id.
MISSING_KEY = "None"


def _message_value(kind: RecordKind, values: dict[str, Column]) -> Column:
    """Serialize a record to JSON from its flattened column values."""

    def get_field_value(column: str) -> Column:
        if column == "coords":
            return F.struct(*(values[axis].alias(axis) for axis in AXES))
        return values[column]

    return write_object(
        *(
            get_field_value(field.column).alias(field.message_name)
            for field in kind.fields
        )
    )


def _message_columns(
    kind: RecordKind, key: Column, values: dict[str, Column]
) -> list[Column]:
    return [
        F.lit(kind.topic).alias("topic"),
        F.coalesce(key, F.lit(MISSING_KEY)).cast("binary").alias("msg_key"),
        _message_value(kind, values).cast("binary").alias("msg_value"),
    ]


def encode_feed_records(
    parsed_snapshots: DataFrame, kind: RecordKind, *columns: str
) -> DataFrame:
    """Encode each snapshot record as a message, keeping ``columns`` and ``item_index``.

    Known fields are renamed and passed through with their original JSON types. Validation is left
    to the consumer.
    """
    field_types = {field.feed_name: "variant" for field in kind.fields}
    if "location" in field_types:
        field_types["location"] = "struct<x:variant,y:variant>"
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in field_types.items())
    values = {field.column: F.col(f"raw.{field.feed_name}") for field in kind.fields}
    values |= {
        "longitude": F.col("raw.location.x"),
        "latitude": F.col("raw.location.y"),
    }
    return (
        explode_records(parsed_snapshots, [kind], *columns)
        .withColumn("raw", read_variant_members(F.col("record"), schema))
        .select(
            *columns,
            "item_index",
            *_message_columns(kind, values["id"].cast("string"), values),
        )
    )


def encode_stored_records(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Encode each typed row as a message. JSON has no NaN or infinity, so those become null."""
    values = {column: F.col(column) for column in kind.columns}
    for axis in AXES:
        degrees = F.col("coords")[axis]
        values[axis] = F.when(F.abs(degrees) < float("inf"), degrees)
    return df.select(*_message_columns(kind, F.col("id"), values))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the message key and value to strings. Invalid UTF-8 becomes null."""
    return messages.withColumns(
        {name: decode_utf8(F.col(name)) for name in ("msg_key", "msg_value")}
    )


def filter_by_topic(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the messages whose topic exactly matches ``kind.topic``."""
    return messages.filter(F.col("topic") == kind.topic)


def with_document(messages: DataFrame, schema: str) -> DataFrame:
    """Parse the value into a ``document`` struct, or null if it is not a UTF-8 JSON object."""
    document = parse_object(decode_utf8(F.col("msg_value")), schema)
    return with_column_evaluated_once(messages, "document", document)


def _value_error_reason() -> Column:
    value = F.col("msg_value")
    return (
        F.when(value.isNull() | (F.length(value) == 0), "empty")
        .when(F.col("document").isNull(), "malformed")
        .when(F.col("document.id").isNull(), "no_id")
    )


def parse_messages(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Add the typed record columns, which are all null if the value cannot be parsed.

    ``reason`` holds the validation error, or null if the value parses to a record with an id.
    """
    record = F.col("document").cast(f"struct<{kind.schema}>")
    return (
        with_document(messages, kind.message_schema)
        .withColumns({"record": record, "reason": _value_error_reason()})
        .select(*messages.columns, "record.*", "reason")
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages with an invalid topic, value or key. ``reason`` is the first failed check."""
    key_matches_id = F.col("msg_key").eqNullSafe(F.col("document.id").cast("binary"))
    reason = F.coalesce(
        F.when(~F.col("topic").isin(*TOPICS), "unknown_topic"),
        _value_error_reason(),
        F.when(~key_matches_id, "key_mismatch"),
    )
    validated_df = with_document(messages, "id string").withColumn("reason", reason)
    return validated_df.filter(F.col("reason").isNotNull()).drop("document")
