"""Build map datasets for incidents and jams: grids, tiles, playback, samples and hotspots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.regions import join_containing_regions
from tailback.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    has_valid_position,
    mercator_tile,
    neighbouring_cells,
)
from tailback.functions.times import HOUR, MINUTE, micros
from tailback.operators.components import connected_components, relabel
from tailback.operators.joins import lookup_join
from tailback.operators.latest import current, current_with_coords, latest_by
from tailback.operators.medians import value_counts, weighted_median
from tailback.operators.ranking import top_per_group
from tailback.records import ACCIDENT, AXES, STREET_KEYS, flatten_coords
from tailback.sinks.files import overwrite_partitions_and_read
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY, REGIONS
from tailback.workspace import materialize, unique_path

CELLS_PER_DEGREE = 128


def density_grid(
    incidents: DataFrame, regions: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count incidents and accidents per region and cell, in every region that contains them."""
    return (
        join_containing_regions(incidents, regions)
        .groupBy("region_name", *grid_cell(cells_per_degree))
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("incident_type") == ACCIDENT).alias("accidents"),
        )
    )


def incident_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident density on a 1/128-degree grid in each monitored region's bounding box."""
    incidents = current_with_coords(
        INCIDENT_HISTORY.read(spark, data_dir), "incident_type"
    )
    return density_grid(incidents, REGIONS.read(spark, data_dir))


def tile_pyramid(incidents: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Compute the count and centroid per Web Mercator tile, rolling up from ``max_zoom``."""
    max_zoom_tiles = (
        incidents.filter(
            "longitude >= -180 AND longitude < 180 AND latitude BETWEEN -85 AND 85"
        )
        .groupBy(*mercator_tile(max_zoom))
        .agg(
            F.count("*").alias("incidents"), *(F.sum(axis).alias(axis) for axis in AXES)
        )
    )
    tile_keys = [
        F.expr(f"shiftright(tile_{axis}, {max_zoom} - zoom) AS tile_{axis}")
        for axis in "xy"
    ]
    total = F.sum("incidents")
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .groupBy("zoom", *tile_keys)
        .agg(
            total.alias("incidents"),
            *((F.sum(axis) / total).alias(axis) for axis in AXES),
        )
    )


def map_tile_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return incident counts and marker positions per tile, partitioned by zoom."""
    out_dir = out_dir or unique_path(spark, "map_tile_counts")
    tiles = tile_pyramid(current_with_coords(INCIDENT_HISTORY.read(spark, data_dir)))
    return overwrite_partitions_and_read(tiles, f"{out_dir}/tiles", "zoom")


def playback_frames(history: DataFrame, lookback: timedelta = 15 * MINUTE) -> DataFrame:
    """Return each incident's latest observation within ``lookback`` before each hour boundary.

    With a lookback of at most an hour, a row belongs to at most one frame, so no join is needed.
    """
    observed_micros = F.unix_micros("observed_at")
    micros_to_frame = F.pmod(-observed_micros, F.lit(micros(HOUR)))
    columns = ["observed_at", "city", "incident_type", "reliability", *AXES]
    observations = (
        flatten_coords(history)
        .filter(F.col("id").isNotNull() & (micros_to_frame < micros(lookback)))
        .select(
            F.timestamp_micros(observed_micros + micros_to_frame).alias("frame_at"),
            "id",
            *columns,
            "obs_no",
        )
    )
    return latest_by(observations, ["frame_at", "id"], ["observed_at", "obs_no"]).drop(
        "obs_no"
    )


def incidents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of active incidents for map playback."""
    return playback_frames(INCIDENT_HISTORY.read(spark, data_dir))


def median_positions(incidents: DataFrame) -> DataFrame:
    """Compute median incident positions per street and per city; city rows have a null street."""
    coordinates = (
        incidents.filter(has_valid_position() & F.col("city").isNotNull())
        .withColumn(
            "street", F.explode(F.array_distinct(F.array("street", F.lit(None))))
        )
        .unpivot(list(STREET_KEYS), list(AXES), "axis", "degrees")
    )
    keys = [*STREET_KEYS, "axis"]
    counts = value_counts(coordinates, keys, "degrees")
    medians = weighted_median(
        counts, keys, "degrees", "median", F.sum("weight").alias("sources")
    )
    return medians.groupBy(*STREET_KEYS, "sources").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in AXES
        )
    )


def estimate_jam_positions(jams: DataFrame, incidents: DataFrame) -> DataFrame:
    """Assign each jam the median incident position of its street, falling back to its city."""
    medians = materialize(median_positions(incidents))
    is_city_level = F.col("street").isNull()

    def build_position(level: str) -> Column:
        return F.struct(F.lit(level).alias("located_by"), "sources", *AXES).alias(
            f"by_{level}"
        )

    joined = lookup_join(
        jams,
        medians.filter(~is_city_level).select(*STREET_KEYS, build_position("street")),
        STREET_KEYS,
    )
    joined = lookup_join(
        joined,
        medians.filter(is_city_level).select("city", build_position("city")),
        ["city"],
    )
    return (
        joined.select("id", F.coalesce("by_street", "by_city").alias("position"))
        .select("id", "position.*")
        .fillna({"located_by": "none", "sources": 0})
    )


def locate_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute jam positions from nearby incidents, since jams have no coordinates."""
    jams = current(JAM_HISTORY.read(spark, data_dir), *STREET_KEYS)
    return estimate_jam_positions(
        jams, current_with_coords(INCIDENT_HISTORY.read(spark, data_dir), *STREET_KEYS)
    )


def sample_per_city(incidents: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` incidents uniformly per city and add a sampling ``weight``.

    The ids with the lowest hashes are selected, so the sample is deterministic.
    """
    incidents = materialize(incidents)
    sampled = top_per_group(
        incidents, ["city"], [F.xxhash64(F.lit(seed), "id"), "id"], size, "draw"
    )
    population = F.count("*")
    weight = population / F.least(population, F.lit(size))
    weights = incidents.groupBy("city").agg(weight.alias("weight"))
    return lookup_join(sampled.drop("draw"), weights, ["city"])


def sample_map_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 incidents per city, with weights, for plotting."""
    incidents = current_with_coords(
        INCIDENT_HISTORY.read(spark, data_dir), "city", "incident_type"
    )
    return sample_per_city(
        incidents.select("id", "city", "incident_type", *AXES), size=50
    )


def hotspot_zones(
    accidents: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Cluster adjacent cells into zones if their accident counts exceed the non-empty cell mean.

    A zone is identified by its westernmost cell, with ties broken by the southernmost.
    """
    cells = materialize(
        accidents.filter(has_valid_position())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("accidents"))
    )
    dense_cells = cells.filter(
        F.col("accidents") > cells.agg(F.avg("accidents")).first()[0]
    ).withColumn("zone", F.shiftleft("cell_x", 32) + F.col("cell_y"))
    edges = (
        dense_cells.select(F.col("zone").alias("a"), F.inline(neighbouring_cells()))
        .join(dense_cells.select(F.col("zone").alias("b"), *CELL_COLUMNS), CELL_COLUMNS)
        .filter("a < b")
    )
    labelled_cells = relabel(dense_cells, connected_components(edges), "zone")
    min_cell = F.min(F.struct(*CELL_COLUMNS))
    zones = labelled_cells.groupBy("zone").agg(
        min_cell["cell_x"].alias("zone_x"),
        min_cell["cell_y"].alias("zone_y"),
        F.count("*").alias("zone_cells"),
        F.sum("accidents").alias("zone_accidents"),
    )
    return lookup_join(labelled_cells, zones, ["zone"]).drop("zone")


def accident_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify accident hotspots as connected components of high-density grid cells."""
    incidents = current_with_coords(
        INCIDENT_HISTORY.read(spark, data_dir), "incident_type"
    )
    return hotspot_zones(incidents.filter(F.col("incident_type") == ACCIDENT))
