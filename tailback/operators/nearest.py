"""Count the earlier reports within a distance range of each report and find the nearest one.

To avoid a report-level self-join, reports are deduplicated by position and time, then grouped into
spatiotemporal tiles. Spark pairs the tiles whose bounding boxes allow a match. A tile entirely
within another's distance and time bounds contributes its report count without being scanned. Only
tiles that straddle a bound or may contain the nearest report are scanned. Those pairs are
distributed evenly across tasks, and each is reduced to at most one row per distinct point.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.geo import EARTH_RADIUS_M
from tailback.functions.numbers import floor_div
from tailback.functions.times import millis
from tailback.operators import boxes
from tailback.operators.boxes import BUCKET_COLUMNS, POINT_COLUMNS
from tailback.operators.evaluation import repartition_across_all_tasks
from tailback.operators.joins import block_join, lookup_join, union_by_name
from tailback.operators.ordered import SlicedWindow, row_number
from tailback.workspace import materialize

TILE_SIZE = 256
BUCKET_SIDE_IN_RADII = 64
# Keep tile time spans short, because the earlier/later boundary crosses every dense cluster.
LAG_IN_RADII = 4

_MATCH_SCHEMA = (
    "pub_millis bigint, longitude double, latitude double, "
    "nearest_id string, distance_m double, lag_millis bigint, candidates bigint"
)


@dataclass(frozen=True)
class SearchBounds:
    """Candidate limits: distance in ``(min_m, max_m]`` and earlier by at most ``max_lag``."""

    min_m: float
    max_m: float
    max_lag: timedelta


def _build_tiles(reports: DataFrame, bounds: SearchBounds) -> DataFrame:
    """Return each tile's bucket, bounding box and distinct points (``spots``) sorted by min id."""

    def add_spatial_index(df: DataFrame) -> DataFrame:
        with_box = boxes.with_point_box(df, bounds.max_lag)
        step = BUCKET_SIDE_IN_RADII / boxes.Z_STEPS
        z_index = boxes.z_order(
            step * bounds.max_m, step * millis(bounds.max_lag) / LAG_IN_RADII
        )
        bucketed = boxes.with_home_bucket(with_box, BUCKET_SIDE_IN_RADII * bounds.max_m)
        return bucketed.withColumn("curve", z_index)

    points = reports.groupBy(*POINT_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    tile_points = F.sort_array(F.collect_list(F.struct("id", "copies", *POINT_COLUMNS)))
    return (
        SlicedWindow(
            add_spatial_index(reports), BUCKET_COLUMNS, ["curve", *POINT_COLUMNS]
        )
        .apply(add_spatial_index(points), place=row_number())
        .groupBy(
            *BUCKET_COLUMNS, floor_div(F.col("place") - 1, TILE_SIZE).alias("number")
        )
        .agg(
            tile_points.alias("spots"),
            F.sum("copies").alias("reports"),
            *boxes.bounding_box(),
        )
        .withColumn("tile", F.struct(*BUCKET_COLUMNS, "number"))
    )


def _candidate_tile_pairs(tiles: DataFrame, bounds: SearchBounds) -> DataFrame:
    """Return tile pairs that may contain a candidate; ``opened`` flags those that need a scan.

    In an unflagged pair, each of the earlier tile's ``reports`` is a candidate for every report in
    the later tile, but is never the nearest.
    """
    summaries = tiles.drop("spots")
    summary = F.struct(*summaries.columns)
    side_m = BUCKET_SIDE_IN_RADII * bounds.max_m
    later = boxes.with_nearby_buckets(summaries, side_m, bounds.max_m)
    min_dist, max_dist = (
        f("later", "earlier") for f in (boxes.least_distance, boxes.greatest_distance)
    )
    max_lag_millis = millis(bounds.max_lag)
    all_within_lag = F.expr(
        f"earlier.t1 < later.t0 AND later.t1 - earlier.t0 <= {max_lag_millis}"
    )
    pairs = materialize(
        block_join(
            later.select(*BUCKET_COLUMNS, summary.alias("later")),
            summaries.select(*BUCKET_COLUMNS, summary.alias("earlier")),
            BUCKET_COLUMNS,
        )
        .filter("earlier.t0 < later.t1")
        .filter(boxes.time_gap_millis("later", "earlier") <= max_lag_millis)
        .filter((min_dist <= bounds.max_m) & (max_dist > bounds.min_m))
        .select(
            *(
                F.col(f"{side}.tile").alias(f"{side}_tile")
                for side in ("later", "earlier")
            ),
            "earlier.reports",
            min_dist.alias("near"),
            F.when(
                all_within_lag & (min_dist > bounds.min_m) & (max_dist <= bounds.max_m),
                max_dist,
            ).alias("assured"),
        )
    )
    upper_bounds = pairs.groupBy("later_tile").agg(F.min("assured").alias("bound"))
    needs_scan = F.expr("assured IS NULL OR near <= bound")
    return lookup_join(pairs, upper_bounds, ["later_tile"]).withColumn(
        "opened", needs_scan
    )


def _with_spots(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Look up the ``later`` and ``earlier`` point arrays for each tile pair."""
    pairs = repartition_across_all_tasks(pairs)
    for side in ("later", "earlier"):
        points = tiles.selectExpr(f"tile AS {side}_tile", f"spots AS {side}")
        pairs = lookup_join(pairs, points, [f"{side}_tile"])
    return pairs.select("later", "earlier")


def _as_arrays(points: pa.ListScalar) -> dict[str, np.ndarray]:
    return {
        name: points.values.field(name).to_numpy()
        for name in ("copies", *POINT_COLUMNS)
    }


def _haversine_matrix_m(
    rows: dict[str, np.ndarray], columns: dict[str, np.ndarray]
) -> np.ndarray:
    """Compute pairwise haversine distances in metres between two sets of positions."""

    def sin_half_delta(axis: str) -> np.ndarray:
        return np.sin(np.subtract.outer(rows[axis], columns[axis]) * (np.pi / 360))

    cos_lat_product = np.outer(
        *(np.cos(np.radians(side["latitude"])) for side in (rows, columns))
    )
    haversine = (
        sin_half_delta("latitude") ** 2
        + cos_lat_product * sin_half_delta("longitude") ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _search_tile_pair(
    later: pa.ListScalar, earlier: pa.ListScalar, bounds: SearchBounds
) -> pa.RecordBatch:
    """Return the nearest match and match count in ``earlier`` for each matched ``later`` point."""
    probes = _as_arrays(later)
    targets = _as_arrays(earlier)
    lag = np.subtract.outer(probes["pub_millis"], targets["pub_millis"])
    distance = _haversine_matrix_m(probes, targets)
    in_range = (distance > bounds.min_m) & (distance <= bounds.max_m)
    matches = in_range & (lag > 0) & (lag <= millis(bounds.max_lag))
    matched_idx = np.flatnonzero(matches.any(axis=1))
    nearest_idx = np.where(matches, distance, np.inf).argmin(axis=1)[matched_idx]
    return pa.record_batch(
        {
            **{name: probes[name][matched_idx] for name in POINT_COLUMNS},
            "nearest_id": earlier.values.field("id").take(nearest_idx),
            "distance_m": distance[matched_idx, nearest_idx],
            "lag_millis": lag[matched_idx, nearest_idx],
            "candidates": matches[matched_idx] @ targets["copies"],
        }
    )


def find_nearest_earlier(reports: DataFrame, bounds: SearchBounds) -> DataFrame:
    """Return the ``id``, nearest candidate and candidate count of each report that has candidates.

    Reports must have non-null ``id``, ``longitude``, ``latitude`` and ``pub_millis`` columns.
    Distance ties for ``nearest_id`` are broken by lowest id.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["later"], batch["earlier"])
            yield pa.concat_batches(
                [_search_tile_pair(later, earlier, bounds) for later, earlier in pairs]
            )

    reports = materialize(reports.select("id", *POINT_COLUMNS))
    tiles = materialize(_build_tiles(reports, bounds))
    pairs = _candidate_tile_pairs(tiles, bounds)
    scanned_matches = _with_spots(pairs.filter("opened"), tiles).mapInArrow(
        search_batches, _MATCH_SCHEMA
    )
    unscanned_counts = (
        pairs.filter("NOT opened")
        .groupBy(F.col("later_tile").alias("tile"))
        .agg(F.sum("reports").alias("candidates"))
        .join(tiles, "tile")
        .select("candidates", F.inline("spots"))
    )
    candidate = F.struct("distance_m", "nearest_id", "lag_millis")
    nearest = F.min(F.when(F.col("distance_m").isNotNull(), candidate))
    point_matches = (
        union_by_name([scanned_matches, unscanned_counts])
        .groupBy(*POINT_COLUMNS)
        .agg(nearest.alias("best"), F.sum("candidates").alias("candidates"))
    )
    return lookup_join(reports, point_matches, POINT_COLUMNS, "inner").select(
        "id", "best.nearest_id", "best.distance_m", "best.lag_millis", "candidates"
    )
