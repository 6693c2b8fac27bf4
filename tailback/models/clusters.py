"""K-means clustering of hourly street jam profiles and accident locations."""

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.regions import join_containing_regions
from tailback.functions.compare import all_not_null
from tailback.functions.numbers import floor_div
from tailback.functions.times import HOUR, hour_of_day, millis
from tailback.operators.joins import lookup_join
from tailback.operators.latest import current, current_with_coords
from tailback.records import ACCIDENT, AXES, STREET_KEYS
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY, REGIONS
from tailback.workspace import materialize, unique_path, release

# Grid resolution for seeding posts, in steps per standard deviation of a region's accidents.
SEED_STEPS_PER_DEVIATION = 12
MAX_LLOYD_STEPS = 10
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005


def hourly_profiles(jams: DataFrame, min_jams: int = 10) -> DataFrame:
    """Compute the fraction of jams published in each UTC hour, per street with enough jams."""
    day_hour = hour_of_day(floor_div(F.col("pub_millis"), millis(HOUR)))
    fractions = [
        F.expr(f"count_if(day_hour = {hour}) / count(*)") for hour in range(24)
    ]
    return (
        jams.where(all_not_null(*STREET_KEYS) & (F.col("pub_millis") >= 0))
        .withColumn("day_hour", day_hour)
        .groupBy(*STREET_KEYS)
        .agg(F.count("*").alias("jams"), F.array(*fractions).alias("profile"))
        .where(F.col("jams") >= min_jams)
    )


def assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Cluster rows by ``profile`` with k-means and add a 1-based ``cluster_no``."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(1))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The default solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(k=clusters, maxIter=15, tol=1e-3, seed=1, solver="row").fit(vectors)
    cluster_no = (F.col("prediction") + 1).alias("cluster_no")
    return model.transform(vectors).select(*profiles.columns, cluster_no)


def cluster_street_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group streets into up to 8 clusters by their hourly jam profiles.

    Each cluster's mean profile is written to ``centres``.
    """
    out_dir = out_dir or unique_path(spark, "cluster_street_profiles")
    jams = current(JAM_HISTORY.read(spark, data_dir), *STREET_KEYS, "pub_millis")
    streets = assign_clusters(materialize(hourly_profiles(jams)), clusters=8)

    schema = "cluster_no int, streets bigint, centre array<double>"
    centres = KeyedTable(spark, f"{out_dir}/centres", schema, key=["cluster_no"])
    centre = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(24))).alias(
        "centre"
    )
    centres.replace(
        streets.groupBy("cluster_no").agg(F.count("*").alias("streets"), centre)
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: F.pow(x - mean, 2))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return streets.join(F.broadcast(centres.read()), "cluster_no").select(
        *STREET_KEYS, "jams", "cluster_no", distance.alias("centre_distance")
    )


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 8
) -> np.ndarray:
    """Fit up to ``k`` centres to a small weighted dataset, keeping the best k-means++ run."""
    rng = np.random.default_rng(1)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres = np.empty((0, points.shape[1]))
        seed_weights = weights
        while len(centres) < k and seed_weights.sum() > 0:
            centres = np.vstack(
                [centres, rng.choice(points, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(50):
            membership = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            membership = membership[membership.sum(axis=1) > 0]
            prev_centres = centres
            centres = membership @ points / membership.sum(axis=1, keepdims=True)
            if np.array_equal(prev_centres, centres):
                break
        return centres

    runs = (fit_once() for _ in range(n_init))
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _collect_posts_by_region(posts: DataFrame) -> DataFrame:
    post = F.struct("post_no", "post_longitude", "post_latitude")
    return posts.groupBy("region_name").agg(F.collect_list(post).alias("posts"))


def _initialize_posts(accidents: DataFrame, num_posts: int) -> DataFrame:
    """Seed post positions from accident counts on a grid scaled to their standard deviation.

    Cells widen with distance from the mean, which bounds the number of cells per region.
    """
    stddev = F.sqrt(
        F.var_pop(F.col("longitude") * F.col("scale")) + F.var_pop("latitude")
    )
    means = [F.avg(axis).alias(f"mean_{axis}") for axis in AXES]
    region_stats = accidents.groupBy("region_name").agg(stddev.alias("spread"), *means)

    def to_grid_index(offset: str) -> Column:
        return F.expr(
            f"floor({SEED_STEPS_PER_DEVIATION} * asinh(try_divide({offset}, spread)))"
        )

    def seed_region(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["east", "north"])
        axis_scales = np.array([cells.scale.iloc[0], 1.0])
        points = cells[list(AXES)].to_numpy()
        weights = cells.accidents.to_numpy(float)
        centres = (
            weighted_k_means(points * axis_scales, weights, num_posts) / axis_scales
        )
        seeds = pd.DataFrame(centres, columns=[f"post_{axis}" for axis in AXES])
        return seeds.assign(
            region_name=cells.region_name.iloc[0], post_no=seeds.index + 1
        )

    east = to_grid_index("(longitude - mean_longitude) * scale")
    north = to_grid_index("latitude - mean_latitude")
    schema = (
        "region_name string, post_no int, post_longitude double, post_latitude double"
    )
    return (
        lookup_join(accidents, region_stats, ["region_name"])
        .groupBy("region_name", "scale", east.alias("east"), north.alias("north"))
        .agg(
            F.count("*").alias("accidents"), *(F.avg(axis).alias(axis) for axis in AXES)
        )
        .groupBy("region_name")
        .applyInPandas(seed_region, schema)
    )


def _with_nearest_post(accidents: DataFrame, posts: DataFrame) -> DataFrame:
    """Add each accident's nearest post and the ``distance`` to it."""

    def with_distance(post: Column) -> Column:
        dx = (post["post_longitude"] - F.col("longitude")) * F.col("scale")
        dy = post["post_latitude"] - F.col("latitude")
        return F.struct(F.hypot(dx, dy).alias("distance"), post.alias("post"))

    return (
        lookup_join(
            accidents, _collect_posts_by_region(posts), ["region_name"], "inner"
        )
        .withColumn("nearest", F.array_min(F.transform("posts", with_distance)))
        .select(*accidents.columns, "nearest.distance", "nearest.post.*")
    )


def _update_centroids(assignments: DataFrame) -> DataFrame:
    """Move each post to the centroid of its accidents and report its ``cost`` before the update."""
    # Clamp the mean to the accidents' range so rounding cannot push it outside the bounding box.
    means = [f"least(greatest(avg({a}), min({a})), max({a})) AS post_{a}" for a in AXES]
    cost = F.sum(F.col("distance") ** 2).alias("cost")
    return assignments.groupBy("region_name", "post_no").agg(cost, *map(F.expr, means))


def assign_posts(
    accidents: DataFrame, regions: DataFrame, num_posts: int = 4
) -> DataFrame:
    """Place posts in each region's bounding box and assign its accidents to the nearest post.

    Distance is planar, with longitude scaled for the box's middle latitude. The posts of all
    regions are refined together by running Lloyd's algorithm over all accidents.
    """
    scale = F.cos(F.radians(F.col("box_top") / 2 + F.col("box_bottom") / 2)).alias(
        "scale"
    )
    region_accidents = join_containing_regions(accidents.select("id", *AXES), regions)
    points = materialize(region_accidents.select("region_name", "id", *AXES, scale))
    posts = _initialize_posts(points, num_posts)
    cost = math.inf
    for _ in range(MAX_LLOYD_STEPS):
        updated_posts = materialize(
            _update_centroids(_with_nearest_post(points, posts))
        )
        release(posts)
        posts = updated_posts
        prev_cost = cost
        cost = updated_posts.agg(F.sum("cost")).first()[0]
        if not cost or cost > (1 - CONVERGENCE_TOLERANCE) * prev_cost:
            break
    assignments = _with_nearest_post(points, posts)
    return assignments.select(
        "region_name", "id", "post_no", "post_longitude", "post_latitude"
    )


def place_response_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose up to four response posts per region by clustering its accident locations."""
    incidents = current_with_coords(
        INCIDENT_HISTORY.read(spark, data_dir), "incident_type"
    )
    accidents = incidents.where(F.col("incident_type") == ACCIDENT)
    return assign_posts(accidents, REGIONS.read(spark, data_dir))
