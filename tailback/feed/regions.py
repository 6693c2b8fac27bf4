"""The catalog of monitored regions, whose bounding boxes are encoded in their polling URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.operators.joins import lookup_join

UNKNOWN_REGION = "unknown_city"
BOUNDS = ("top", "bottom", "left", "right")

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _query_parameter(name: str) -> Column:
    """Extract the first value of a URL query parameter, or null, without percent-decoding."""
    query = F.regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    return F.get(F.regexp_extract_all(query, F.lit(rf"(?:\A|&){name}=([^&]*)")), 0)


def _parse_finite_number(text: Column) -> Column:
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def with_url_parameters(regions: DataFrame) -> DataFrame:
    """Add the four ``box_`` bounds, ``env`` and ``feed_types`` from each region's URL."""
    bbox = {
        f"box_{bound}": _parse_finite_number(_query_parameter(bound))
        for bound in BOUNDS
    }
    return regions.withColumns(
        {
            **bbox,
            "env": _query_parameter("env"),
            "feed_types": _query_parameter("types"),
        }
    )


def owners(regions: DataFrame) -> DataFrame:
    """Return the ``entry_no`` and ``region_name`` of the first catalog entry for each URL."""
    return regions.groupBy("url").agg(
        F.min("entry_no").alias("entry_no"),
        F.min_by("region_name", "entry_no").alias("region_name"),
    )


def tag_region(
    snapshots: DataFrame, regions: DataFrame, default: str | None = UNKNOWN_REGION
) -> DataFrame:
    """Add ``region_name`` by looking up each row's exact URL in the region catalog.

    The catalog is small, so Spark broadcasts it after checking its size.
    """
    joined_df = lookup_join(snapshots, owners(regions).drop("entry_no"), ["url"])
    return joined_df.withColumn(
        "region_name", F.coalesce("region_name", F.lit(default))
    )


def _floor_degree(column: str) -> Column:
    return F.floor(F.greatest(F.least(column, F.lit(180.0)), F.lit(-180.0)))


def join_containing_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each point to the name and bounding box of every region that contains it.

    Bounds are inclusive. Boxes are exploded into the one-degree grid cells they overlap, which
    serve as join keys, so each point is compared only with nearby boxes.
    """
    boxes = (
        with_url_parameters(regions)
        .filter("box_bottom <= box_top AND box_left <= box_right")
        .select("region_name", *(f"box_{bound}" for bound in BOUNDS))
    )
    for cell_column, low, high in (
        ("_east", "left", "right"),
        ("_north", "bottom", "top"),
    ):
        degrees = F.sequence(_floor_degree(f"box_{low}"), _floor_degree(f"box_{high}"))
        boxes = boxes.withColumn(cell_column, F.explode(degrees))
    join_keys = {
        "_east": _floor_degree("longitude"),
        "_north": _floor_degree("latitude"),
    }
    return (
        points.withColumns(join_keys)
        .join(boxes, list(join_keys))
        .filter("longitude BETWEEN box_left AND box_right")
        .filter("latitude BETWEEN box_bottom AND box_top")
        .drop(*join_keys)
    )
