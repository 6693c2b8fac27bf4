"""Jobs over archived feed responses: the region catalog, validation and typed backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.regions import owners, tag_region, with_url_parameters
from tailback.feed.snapshots import (
    OK,
    open_snapshots,
    record_count,
    extract_typed_records,
)
from tailback.operators.evaluation import spread
from tailback.records import DECIMAL_SPEED_JAM, INCIDENT, KINDS, flatten_coords
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import REGIONS, SNAPSHOTS
from tailback.workspace import materialize, unique_path


def describe_regions(regions: DataFrame) -> DataFrame:
    """Parse region URLs into typed columns, validate bounding boxes and flag duplicate URLs."""
    is_valid_box = F.expr(
        "-90 <= box_bottom AND box_bottom <= box_top AND box_top <= 90 "
        "AND -180 <= box_left AND box_left <= box_right AND box_right <= 180"
    )
    first_entries = owners(regions).select(
        "url", F.col("entry_no").alias("first_entry")
    )
    return (
        with_url_parameters(regions)
        .join(first_entries, "url")
        .withColumn("box_valid", F.coalesce(is_valid_box, F.lit(False)))
        .withColumn("shadowed", F.col("first_entry") < F.col("entry_no"))
        .drop("url", "first_entry")
    )


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monitored regions as typed bounding boxes, flagging invalid and shadowed entries.

    An entry is shadowed if an earlier one has the same URL and therefore gets all its responses.
    """
    return describe_regions(REGIONS.read(spark, data_dir))


def parse_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each archived response and return its region, parse status and record counts.

    Empty and malformed responses are written, with their raw body, to ``quarantine``.
    """
    out_dir = out_dir or unique_path(spark, "parse_snapshots")
    is_invalid = F.col("status") != OK
    tagged = tag_region(
        spread(SNAPSHOTS.read(spark, data_dir)), REGIONS.read(spark, data_dir)
    )
    parsed = materialize(
        open_snapshots(tagged)
        .withColumns({kind.feed_array: record_count(kind) for kind in KINDS})
        .withColumn("body", F.when(is_invalid, F.col("body")))
    )
    schema = f"{SNAPSHOTS.schema}, region_name string, status string"
    quarantine = KeyedTable(spark, f"{out_dir}/quarantine", schema, key=["snapshot_id"])
    quarantine.write(parsed.filter(is_invalid))
    return parsed.select("snapshot_id", "region_name", "status", "alerts", "jams")


def normalize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed incident records from archived responses, for backfills that bypass the log.

    All alerts are kept, including duplicates and those missing an id or a location.
    """
    return flatten_coords(
        extract_typed_records(spread(SNAPSHOTS.read(spark, data_dir)), INCIDENT)
    )


def normalize_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed jam records from archived responses, preserving the feed's decimal speeds."""
    return extract_typed_records(
        spread(SNAPSHOTS.read(spark, data_dir)), DECIMAL_SPEED_JAM
    )
