"""Spatiotemporal bounding boxes and buckets for pruning pairs of reports that are far apart.

Coordinates are Cartesian, and Euclidean distance never exceeds great-circle distance. These filters
therefore prune only pairs that the exact great-circle test would also reject, and they need no
special handling at the poles or the date line. A box is the columns ``x0``, ``x1`` ... ``t0``,
``t1``. Functions that compare two boxes refer to each by DataFrame alias or struct column name.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.geo import cartesian_m
from tailback.functions.numbers import floor_div
from tailback.functions.times import millis

SPATIAL_AXES = ("x", "y", "z")
POINT_COLUMNS = ("pub_millis", "longitude", "latitude")
BUCKET_COLUMNS = ("slot", *(f"bucket_{axis}" for axis in SPATIAL_AXES))
# Covers floating-point error and the difference between arc and chord over a few kilometres.
TOLERANCE_M = 0.01
# Number of steps per axis before ``z_order`` wraps around.
Z_STEPS = 2**15


def with_point_box(reports: DataFrame, slot_length: timedelta) -> DataFrame:
    """Add a zero-size bounding box at each report's position and time, plus its time ``slot``."""
    position = {**cartesian_m(), "t": F.col("pub_millis")}
    bounds = {
        f"{axis}{suffix}": value for axis, value in position.items() for suffix in "01"
    }
    return reports.withColumns(
        {**bounds, "slot": floor_div(position["t"], millis(slot_length))}
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of all boxes in a group."""
    return [
        agg_func(f"{axis}{suffix}").alias(f"{axis}{suffix}")
        for axis in (*SPATIAL_AXES, "t")
        for suffix, agg_func in (("0", F.min), ("1", F.max))
    ]


def _euclidean_norm(components: list[str]) -> Column:
    return F.expr(f"sqrt({' + '.join(f'{expr} * {expr}' for expr in components)})")


def least_distance(one: str, other: str) -> Column:
    """Return a lower bound on the distance between a point in one box and a point in the other."""
    gaps = [
        f"greatest({one}.{a}0 - {other}.{a}1, {other}.{a}0 - {one}.{a}1, 0D)"
        for a in SPATIAL_AXES
    ]
    return _euclidean_norm(gaps) - TOLERANCE_M


def greatest_distance(one: str, other: str) -> Column:
    """Return an upper bound on the distance between a point in one box and a point in the other."""
    spans = [
        f"greatest({one}.{a}1 - {other}.{a}0, {other}.{a}1 - {one}.{a}0)"
        for a in SPATIAL_AXES
    ]
    return _euclidean_norm(spans) + TOLERANCE_M


def may_be_within(one: str, other: str, max_distance_m: float) -> Column:
    """Return a predicate that is false only if the boxes are more than ``max_distance_m`` apart."""
    return least_distance(one, other) <= max_distance_m


def z_order(step_m: float, step_millis: float) -> Column:
    """Return the Z-order (Morton) code of a box's minimum corner, for spatiotemporal locality."""
    steps = {**dict.fromkeys(SPATIAL_AXES, step_m), "t": step_millis}
    # Parsing a binary string as hexadecimal spaces its digits four bits apart for interleaving.
    spread_bits = (
        f"shiftleft(bigint(conv(bin(pmod(floor({axis}0 / {step}D), {Z_STEPS})), 16, 10)), {shift})"
        for shift, (axis, step) in enumerate(steps.items())
    )
    return F.expr(" + ".join(spread_bits))


def time_gap_millis(one: str, other: str) -> Column:
    """Return the gap between the time ranges of two boxes; zero or negative if they overlap."""
    return F.expr(f"greatest({one}.t0 - {other}.t1, {other}.t0 - {one}.t1)")


def cube(side_m: float) -> Column:
    """Return the indices of the cubic grid cell that contains a box's minimum corner."""
    return F.struct(
        *(F.floor(F.col(f"{axis}0") / side_m).alias(axis) for axis in SPATIAL_AXES)
    )


def with_home_bucket(boxes: DataFrame, side_m: float) -> DataFrame:
    """Add the spatial bucket that contains each box's minimum corner."""
    return boxes.withColumns(
        {f"bucket_{a}": F.floor(F.col(f"{a}0") / side_m) for a in SPATIAL_AXES}
    )


def with_nearby_buckets(boxes: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    """Replicate each box to all buckets within ``radius_m``, in its own and the previous slot."""
    radius_m += TOLERANCE_M
    for axis in SPATIAL_AXES:
        low = F.col(f"{axis}0") - radius_m
        high = F.col(f"{axis}1") + radius_m
        buckets = F.sequence(F.floor(low / side_m), F.floor(high / side_m))
        boxes = boxes.withColumn(f"bucket_{axis}", F.explode(buckets))
    return boxes.withColumn(
        "slot", F.explode(F.array(F.col("slot"), F.col("slot") - 1))
    )
