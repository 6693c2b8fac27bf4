"""GeoJSON layers for map tools: incidents as points and jams as lines.

Jam messages have no geometry, so the layers are built from the saved responses. A layer is a
directory of newline-delimited GeoJSON files, which can be written and read in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.snapshots import explode_records, open_snapshots
from tailback.functions.geo import line_length_m
from tailback.functions.json import read_members, non_string_json, quote_lossy_numbers
from tailback.operators.evaluation import spread, with_column_evaluated_once
from tailback.operators.joins import union_by_name
from tailback.operators.latest import latest_by
from tailback.records import (
    DECIMAL_SPEED_JAM,
    FEED_POINT,
    INCIDENT,
    RecordKind,
    flatten_coords,
)
from tailback.sinks.files import create_version_folder
from tailback.sources.tables import SNAPSHOTS
from tailback.workspace import materialize, unique_path, release

POINT, LINE = "Point", "LineString"
LAYERS = {INCIDENT: POINT, DECIMAL_SPEED_JAM: LINE}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def latest_observations(snapshots: DataFrame) -> DataFrame:
    """Return the latest fetched JSON ``record`` per ``kind`` and ``id``, parsing only the ids."""
    feed_schema = ", ".join(kind.feed_schema for kind in LAYERS)
    body = quote_lossy_numbers(F.col("body"), feed_schema)
    parsed = open_snapshots(snapshots.withColumn("body", body))
    records = explode_records(parsed, list(LAYERS), "fetched_at", "snapshot_id")
    with_ids = with_column_evaluated_once(
        records, "id", read_members(F.col("record"), "id string")["id"]
    )
    order = ["fetched_at", "snapshot_id", "item_index"]
    return latest_by(with_ids.filter(F.col("id").isNotNull()), ["kind", "id"], order)


def _is_valid_position(point: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates a missing GPS fix."""
    x, y = point["x"], point["y"]
    return x.between(-180, 180) & y.between(-90, 90) & ((x != 0) | (y != 0))


def _coordinates(point: Column) -> Column:
    return F.array(point["x"], point["y"])


def to_geojson_features(observations: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert records of one kind to GeoJSON features, with their fields as properties.

    The geometry is null unless every position is valid and a line has at least two.
    """
    record, shape = F.col("record"), F.col("shape")
    if LAYERS[kind] == POINT:
        raw_shape = read_members(record, f"location {FEED_POINT}")["location"]
        is_valid = _is_valid_position(shape)
        coordinates = _coordinates(shape)
    else:
        raw_shape = read_members(
            non_string_json(record, "path"), f"array<{FEED_POINT}>"
        )
        is_valid = (F.size(shape) >= 2) & F.forall(shape, _is_valid_position)
        coordinates = F.transform(shape, _coordinates)
    typed_record = read_members(record, kind.feed_schema).cast(f"struct<{kind.schema}>")
    with_shape = with_column_evaluated_once(
        observations.filter(F.col("kind") == kind.name), "shape", raw_shape
    )
    records = with_column_evaluated_once(with_shape, "typed", typed_record).select(
        "typed.*", "fetched_at", "shape"
    )
    geometry = F.struct(
        F.lit(LAYERS[kind]).alias("type"), coordinates.alias("coordinates")
    )
    return flatten_coords(records).select(
        F.lit("Feature").alias("type"),
        "id",
        F.when(is_valid, geometry).alias("geometry"),
        F.struct(*kind.flat_columns, "fetched_at").alias("properties"),
    )


def measure_features(features: DataFrame, kind: RecordKind) -> DataFrame:
    """Return each feature's geometry type, vertex count, first position and length."""
    coordinates = F.col("geometry.coordinates")
    positions = coordinates
    if LAYERS[kind] == POINT:
        positions = F.when(coordinates.isNotNull(), F.array(coordinates))
    return features.select(
        F.lit(kind.name).alias("kind"),
        "id",
        "properties.fetched_at",
        F.col("geometry.type").alias("geometry_type"),
        F.array_size(positions).alias("vertices"),
        positions[0][0].alias("longitude"),
        positions[0][1].alias("latitude"),
        line_length_m(positions).alias("line_m"),
    )


def export_map_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export incidents as GeoJSON points and jams as lines, and summarize the exported features.

    Each run creates a versioned directory under ``layers`` with one layer per record kind.
    """
    export_dir = create_version_folder(
        spark, f"{out_dir or unique_path(spark, 'export_map_layers')}/layers"
    )
    observations = materialize(
        latest_observations(spread(SNAPSHOTS.read(spark, data_dir)))
    )
    summaries = []
    for kind in LAYERS:
        features = to_geojson_features(observations, kind)
        path = f"{export_dir}/{kind.topic}"
        features.write.options(**_JSON_OPTIONS).json(path)
        exported = (
            spark.read.schema(features.schema).options(**_JSON_OPTIONS).json(path)
        )
        summaries.append(measure_features(exported, kind))
    release(observations)
    return union_by_name(summaries)
