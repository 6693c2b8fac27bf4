"""Geospatial expressions over the ``longitude`` and ``latitude`` columns, in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CELL_COLUMNS = ["cell_x", "cell_y"]


def coordinates_in_range() -> Column:
    """Check that both coordinates are non-null and within their valid ranges."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def has_valid_position() -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates a missing GPS fix."""
    return coordinates_in_range() & (
        (F.col("longitude") != 0) | (F.col("latitude") != 0)
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` on a regular longitude/latitude grid."""
    return [
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
    ]


def neighbouring_cells() -> Column:
    """Return an array of the row's ``(cell_x, cell_y)`` and its eight adjacent cells."""
    return F.array(
        *(
            F.expr(f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)")
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        )
    )


def mercator_tile(zoom: int) -> list[Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile at the given zoom level."""
    tiles_per_axis = float(2**zoom)
    northing = F.asinh(F.tan(F.radians("latitude"))) / math.pi
    return [
        F.floor(tiles_per_axis * (F.col("longitude") + 180) / 360).alias("tile_x"),
        F.floor(tiles_per_axis * (1 - northing) / 2).alias("tile_y"),
    ]


def _haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def great_circle_m(left: str, right: str) -> Column:
    """Return the haversine distance between two points, given as struct names or table aliases."""
    axes = ("longitude", "latitude")
    return _haversine_m(
        *(F.col(f"{name}.{axis}") for name in (left, right) for axis in axes)
    )


def line_length_m(positions: Column) -> Column:
    """Return the length of a polyline, an array of one or more ``[longitude, latitude]`` pairs."""
    num_segments = F.array_size(positions) - 1
    segment_lengths = F.zip_with(
        F.slice(positions, 1, num_segments),
        F.slice(positions, 2, num_segments),
        lambda start, end: _haversine_m(start[0], start[1], end[0], end[1]),
    )
    return F.aggregate(
        segment_lengths, F.lit(0.0), lambda total, length: total + length
    )


def cartesian_m() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, avoiding antimeridian and polar edge cases."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
