"""Detect invalid values that pass parsing, and values that the parser silently drops."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.messages import filter_by_topic, with_document
from tailback.feed.regions import join_containing_regions
from tailback.functions.compare import all_not_null
from tailback.functions.geo import has_valid_position, coordinates_in_range
from tailback.functions.json import read_members
from tailback.functions.times import DAY, MINUTE, millis
from tailback.operators.evaluation import spread
from tailback.operators.joins import union_by_name
from tailback.operators.latest import (
    current_with_coords,
    last_values,
    aggregate_per_record,
)
from tailback.records import AXES, INCIDENT, JAM, KINDS, TOPICS, RecordKind
from tailback.sources.tables import HISTORY, INCIDENT_HISTORY, MESSAGES, REGIONS
from tailback.workspace import materialize


def audit_positions(incidents: DataFrame, regions: DataFrame) -> DataFrame:
    """Return incidents outside all regions, with the cause and, if swapped, fixed coordinates."""

    def match_to_regions(points: DataFrame) -> DataFrame:
        return join_containing_regions(
            points.filter(has_valid_position()), regions
        ).select("id", *AXES)

    incidents = materialize(incidents.select("id", *AXES))
    unmatched = incidents.join(match_to_regions(incidents), "id", "left_anti")
    swapped = match_to_regions(incidents.toDF("id", *reversed(AXES))).distinct()
    fault = (
        F.when(~all_not_null(*AXES), "missing")
        .when(F.col("repaired_longitude").isNotNull(), "swapped")
        .when(~coordinates_in_range(), "out_of_range")
        .when(~has_valid_position(), "zero")
        .otherwise("outside_regions")
    )
    repaired_columns = [f"repaired_{axis}" for axis in AXES]
    return unmatched.join(swapped.toDF("id", *repaired_columns), "id", "left").select(
        "id", fault.alias("fault"), *AXES, *repaired_columns
    )


def repair_incident_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose incidents missing from regional maps and correct swapped coordinates.

    The feed is polled by bounding box, so a position outside every box must be invalid.
    """
    incidents = current_with_coords(INCIDENT_HISTORY.read(spark, data_dir))
    return audit_positions(incidents, REGIONS.read(spark, data_dir))


def audit_publication_times(
    history: DataFrame,
    max_age: timedelta = 365 * DAY,
    max_clock_skew: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find and correct publication times that are inconsistent with a record's first observation.

    Times in seconds are converted to milliseconds. Other faults use the first observation time.
    """
    pub_millis = F.col("pub_millis")
    first_seen_millis = F.unix_millis("first_seen")

    def is_plausible(epoch_millis: Column) -> Column:
        return epoch_millis.between(
            first_seen_millis - millis(max_age),
            first_seen_millis + millis(max_clock_skew),
        )

    scaled_millis = F.try_multiply(pub_millis, F.lit(1000))
    fault = (
        F.when(pub_millis.isNull() | (pub_millis == 0), "missing")
        .when(is_plausible(pub_millis), None)
        .when(is_plausible(scaled_millis), "in_seconds")
        .when(pub_millis > first_seen_millis, "in_future")
        .otherwise("too_old")
    )
    repaired_millis = F.when(fault == "in_seconds", scaled_millis).otherwise(
        first_seen_millis
    )
    return (
        aggregate_per_record(history, *last_values("pub_millis"))
        .select(
            "id",
            fault.alias("fault"),
            "pub_millis",
            repaired_millis.alias("repaired_millis"),
        )
        .filter(F.col("fault").isNotNull())
    )


def repair_publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid publication times and their corrected values for every record kind."""
    return union_by_name(
        audit_publication_times(HISTORY[kind].read(spark, data_dir)).select(
            F.lit(kind.name).alias("kind"), "*"
        )
        for kind in KINDS
    )


def find_misrouted(messages: DataFrame) -> DataFrame:
    """Find messages that populate fields unique to the other kind and none unique to their own."""
    field_names = {
        kind: {field.message_name for field in kind.fields} for kind in KINDS
    }
    unique_fields = {
        kind: sorted(field_names[kind] - (field_names[INCIDENT] & field_names[JAM]))
        for kind in KINDS
    }
    schema = ", ".join(
        f"{name} string"
        for name in ["id", *unique_fields[INCIDENT], *unique_fields[JAM]]
    )
    has_incident_fields, has_jam_fields = (
        F.coalesce(*(f"document.{name}" for name in unique_fields[kind])).isNotNull()
        for kind in KINDS
    )
    expected_topic = (
        F.when(has_incident_fields, INCIDENT.topic)
        .otherwise(JAM.topic)
        .alias("belongs_on")
    )
    return (
        with_document(messages.filter(F.col("topic").isin(*TOPICS)), schema)
        .filter(has_incident_fields != has_jam_fields)
        .select("topic", "msg_partition", "msg_offset", "document.id", expected_topic)
        .filter(F.col("topic") != F.col("belongs_on"))
    )


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jams sent as incidents and vice versa, which would be stored as mostly null rows."""
    return find_misrouted(spread(MESSAGES.read(spark, data_dir)))


def count_parser_losses(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Count the values sent and those parsed as null for each non-string field of a topic.

    A position that is not a JSON object counts as one lost value. Each coordinate is also
    reported as a separate field.
    """
    typed_fields = [field for field in kind.fields if field.sql_type != "string"]
    string_schema = ", ".join(f"{field.message_name} string" for field in typed_fields)
    raw_messages = with_document(
        filter_by_topic(messages, kind), string_schema
    ).withColumnRenamed("document", "sent")
    value_pairs = {
        field.column: (
            F.col("sent")[field.message_name],
            F.col("document")[field.message_name],
        )
        for field in typed_fields
    }
    if "coords" in value_pairs:
        raw_coords, parsed_coords = value_pairs["coords"]
        raw_axes = read_members(
            raw_coords, ", ".join(f"{axis} string" for axis in AXES)
        )
        value_pairs |= {
            axis: (
                F.when(parsed_coords.isNotNull(), raw_axes[axis]),
                parsed_coords[axis],
            )
            for axis in AXES
        }

    def summarize_field(column: str, raw_value: Column, parsed_value: Column) -> Column:
        lost_value = F.when(parsed_value.isNull(), raw_value)
        return F.struct(
            F.lit(column).alias("field_name"),
            F.count(raw_value).alias("sent_values"),
            F.count(lost_value).alias("lost_values"),
            F.min(lost_value).alias("example"),
        )

    return (
        with_document(raw_messages, kind.message_schema)
        .groupBy("topic")
        .agg(
            F.array(
                *(
                    summarize_field(column, *pair)
                    for column, pair in value_pairs.items()
                )
            ).alias("fields")
        )
        .select("topic", F.inline("fields"))
    )


def parser_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that parse as null under the declared schemas, such as quoted numbers."""
    messages = spread(MESSAGES.read(spark, data_dir))
    return union_by_name(count_parser_losses(messages, kind) for kind in KINDS)
