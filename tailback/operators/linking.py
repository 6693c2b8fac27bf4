"""Cluster reports transitively by proximity in space and time.

Reports must have non-null ``id``, ``longitude``, ``latitude`` and ``pub_millis`` columns.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.geo import great_circle_m
from tailback.functions.times import millis
from tailback.operators import boxes
from tailback.operators.boxes import BUCKET_COLUMNS, POINT_COLUMNS
from tailback.operators.components import connected_components, relabel
from tailback.operators.joins import lookup_join
from tailback.workspace import materialize

# Approximate upper bound on the comparisons per report for a single join key.
BLOCK_SIZE = 256


class _Cells:
    """Grid index of reports, with cells small enough that any two reports in a cell are linked."""

    def __init__(
        self,
        reports: DataFrame,
        match_keys: Sequence[str],
        max_m: float,
        max_lag: timedelta,
    ):
        self._same = list(match_keys)
        self._max_m = max_m
        self._max_lag = millis(max_lag)
        self._side_m = (max_m - boxes.TOLERANCE_M) / math.sqrt(3)
        self.members = boxes.with_point_box(reports, max_lag).withColumn(
            "cell",
            F.struct(*match_keys, "slot", boxes.cube(self._side_m).alias("cube")),
        )
        self.summaries = materialize(
            self.members.groupBy("cell", *match_keys, "slot").agg(
                F.min("id").alias("node"),
                F.count("*").alias("size"),
                F.min(F.struct(*POINT_COLUMNS)).alias("first"),
                F.max(F.struct(*POINT_COLUMNS)).alias("last"),
                *boxes.bounding_box(),
            )
        )

    def neighbours(self) -> DataFrame:
        """Return candidate cell pairs whose bounding boxes are within the distance and time limits.

        One pair of reports is tested per cell pair, and ``proven`` is true if it is linked. The
        grid geometry bounds the number of cells per bucket, regardless of the report count.
        """
        bucket_m = 16 * self._side_m
        join_keys = [*self._same, *BUCKET_COLUMNS]
        summary = F.struct(*self.summaries.drop(*join_keys).columns)
        later = boxes.with_nearby_buckets(
            self.summaries, bucket_m, self._max_m + self._side_m
        )
        earlier = boxes.with_home_bucket(self.summaries, bucket_m)
        return materialize(
            later.select(*join_keys, summary.alias("one"))
            .join(earlier.select(*join_keys, summary.alias("other")), join_keys)
            .filter("other.cell.slot < one.cell.slot OR other.node < one.node")
            .filter(self._in_reach("one", "other"))
            .selectExpr("one.node AS a", "other.node AS b", "one", "other")
            .withColumn("proven", self._linked("one.first", "other.last"))
        )

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(a, b)`` edges for cell pairs with at least one linked pair of reports.

        Only reports within range of the other cell's bounding box are compared, block by block.
        The semi join stops at the first match for each report.
        """
        points = self.members.select(F.struct("*").alias("spot"))
        pair_key = F.array("one.node", "other.node").alias("pair")
        block_count = F.ceil(F.col("one.size") / BLOCK_SIZE).alias("blocks")

        def select_candidates(side: str, opposite: str, block: Column) -> DataFrame:
            return (
                pairs.join(points, F.col(f"{side}.cell") == F.col("spot.cell"))
                .filter(self._in_reach("spot", opposite))
                .select(
                    "a",
                    "b",
                    pair_key,
                    block_count,
                    *(f"spot.{name}" for name in POINT_COLUMNS),
                )
                .distinct()
                .withColumn("block", block)
                .alias(side)
            )

        blocks = F.col("blocks")
        left = select_candidates(
            "one", "other", F.pmod(F.xxhash64(*POINT_COLUMNS), blocks)
        )
        right = select_candidates(
            "other", "one", F.explode(F.sequence(F.lit(0), blocks - 1))
        )
        same_block = F.expr("one.pair = other.pair AND one.block = other.block")
        linked = left.join(
            right, same_block & self._linked("one", "other"), "left_semi"
        )
        return linked.select("a", "b").distinct()

    def _linked(self, one: str, other: str) -> Column:
        within_lag = (
            F.expr(f"abs({one}.pub_millis - {other}.pub_millis)") <= self._max_lag
        )
        return within_lag & (great_circle_m(one, other) <= self._max_m)

    def _in_reach(self, one: str, other: str) -> Column:
        within_lag = boxes.time_gap_millis(one, other) <= self._max_lag
        return within_lag & boxes.may_be_within(one, other, self._max_m)


def cluster_reports(
    reports: DataFrame, match_keys: Sequence[str], max_m: float, max_lag: timedelta
) -> DataFrame:
    """Transitively cluster reports that share ``match_keys`` and are close in space and time.

    Returns each report's ``id``, ``group_id`` (the lowest id in its cluster) and ``group_size``.

    Graph nodes are cells rather than reports, which avoids pairwise comparisons within a cell.
    Two dense cells are compared report by report only if they are not already connected.
    """
    cells = _Cells(reports, match_keys, max_m, max_lag)
    pairs = cells.neighbours()
    untested_count = F.when(
        ~F.col("proven"), F.col("one.size").cast("double") * F.col("other.size") - 1
    )
    proven_edges = pairs.filter("proven").select("a", "b")
    confirmed_edges = cells.confirm(pairs.filter(untested_count.between(1, BLOCK_SIZE)))
    components = connected_components(proven_edges.union(confirmed_edges))
    grouped = relabel(
        cells.summaries.withColumn("group", F.col("node")), components, "group"
    )

    dense_pairs = pairs.filter(untested_count > BLOCK_SIZE)
    if not dense_pairs.isEmpty():
        unconnected = relabel(
            relabel(dense_pairs, components, "a"), components, "b"
        ).filter("a != b")
        grouped = relabel(
            grouped,
            connected_components(cells.confirm(materialize(unconnected))),
            "group",
        )

    groups = grouped.groupBy("group").agg(
        F.min("node").alias("group_id"), F.sum("size").alias("group_size")
    )
    cell_groups = lookup_join(grouped.select("cell", "group"), groups, ["group"])
    return lookup_join(cells.members, cell_groups, ["cell"]).select(
        "id", "group_id", "group_size"
    )
