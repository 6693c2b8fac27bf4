"""Monitor the raw feed for outages, schema drift, and records added or removed between polls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.regions import tag_region
from tailback.feed.snapshots import OK, explode_records, open_snapshots
from tailback.functions.json import is_object, member_types, read_members
from tailback.functions.times import SECOND, micros, micros_between
from tailback.operators.evaluation import spread
from tailback.operators.ordered import SlicedWindow, preceding_max, lag_value
from tailback.records import KINDS, RecordKind
from tailback.sources.tables import REGIONS, SNAPSHOTS
from tailback.workspace import materialize

POLL_INTERVAL = timedelta(seconds=15)


def find_feed_gaps(
    snapshots: DataFrame,
    regions: DataFrame,
    gap_threshold: timedelta = 2 * POLL_INTERVAL,
) -> DataFrame:
    """Find long gaps between valid responses per region and count the failed polls in each."""
    tagged = tag_region(snapshots, regions, default=None).filter(
        "region_name IS NOT NULL"
    )
    polls = materialize(
        tagged.groupBy("region_name", "fetched_at").agg(
            F.bool_or(is_object(F.col("body"))).alias("usable"),
            F.count("*").alias("polls"),
        )
    )
    succeeded_at = F.when(F.col("usable"), F.col("fetched_at"))
    failed_polls = F.when(F.col("usable"), 0).otherwise(F.col("polls"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        SlicedWindow(polls, ["region_name"], ["fetched_at"])
        .apply(polls, gap_start=preceding_max(succeeded_at))
        .groupBy("region_name", "gap_start")
        .agg(
            F.max(succeeded_at).alias("gap_end"),
            F.sum(failed_polls).alias("failed_polls"),
        )
        .filter(gap_micros > micros(gap_threshold))
        .withColumn("gap_seconds", gap_micros / micros(SECOND))
        .select("region_name", "gap_start", "gap_end", "gap_seconds", "failed_polls")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over 30 seconds in which a region returned no valid response.

    ``failed_polls`` distinguishes invalid responses from polls that were never saved.
    """
    return find_feed_gaps(
        spread(SNAPSHOTS.read(spark, data_dir)), REGIONS.read(spark, data_dir)
    )


def profile_feed_fields(snapshots: DataFrame) -> DataFrame:
    """Count records per field and JSON type, with the first and last fetch time of each."""
    used_fields = [
        f"{kind.name}.{field.feed_name}" for kind in KINDS for field in kind.fields
    ]
    return (
        explode_records(open_snapshots(snapshots), KINDS, "fetched_at")
        .select("kind", "fetched_at", F.inline(member_types(F.col("record"))))
        .groupBy("kind", "field_name", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_used", F.concat_ws(".", "kind", "field_name").isin(used_fields))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed, flagging those the producer uses."""
    return profile_feed_fields(spread(SNAPSHOTS.read(spark, data_dir)))


def _record_ids(kind: RecordKind) -> Column:
    ids = F.transform(
        kind.feed_array, lambda record: read_members(record, "id string")["id"]
    )
    return F.coalesce(F.array_compact(ids), F.array()).alias(kind.name)


def diff_snapshots(
    snapshots: DataFrame, max_gap: timedelta = 4 * POLL_INTERVAL
) -> DataFrame:
    """Return the ids added or removed in each response since the previous one from the same URL.

    Each response stays a single row with arrays of ids to avoid shuffling individual records.
    """
    ids_per_snapshot = materialize(
        open_snapshots(snapshots)
        .filter(F.col("status") == OK)
        .select("url", "fetched_at", "snapshot_id", *map(_record_ids, KINDS))
    )
    previous = lag_value(
        F.struct("snapshot_id", "fetched_at", *(kind.name for kind in KINDS))
    )
    differences = [
        F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(change_type).alias("change_type"),
            F.array_except(present_in, absent_from).alias("ids"),
        )
        for kind in KINDS
        for change_type, present_in, absent_from in (
            ("appeared", kind.name, f"earlier.{kind.name}"),
            ("cleared", f"earlier.{kind.name}", kind.name),
        )
    ]
    return (
        SlicedWindow(ids_per_snapshot, ["url"], ["fetched_at", "snapshot_id"])
        .apply(ids_per_snapshot, earlier=previous)
        .filter(micros_between("earlier.fetched_at", "fetched_at") <= micros(max_gap))
        .select("*", F.inline(F.array(*differences)))
        .select(
            "snapshot_id",
            "kind",
            F.explode("ids").alias("id"),
            "change_type",
            "fetched_at",
            F.col("earlier.snapshot_id").alias("previous_snapshot_id"),
        )
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents and jams that appeared or cleared between polls at most a minute apart."""
    return diff_snapshots(spread(SNAPSHOTS.read(spark, data_dir)))
