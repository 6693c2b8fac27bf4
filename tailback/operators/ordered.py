"""Window functions that split skewed keys across tasks.

A standard window sorts all rows of a key in one task. ``SlicedWindow`` samples the rows and
range-partitions each skewed key into slices of roughly equal size. Each slice is evaluated
independently, then merged with a carry value from the key's other slices, computed from one summary
row per slice. Sampling only determines the slice boundaries, so results are exact. If no key is
skewed, the plan is that of a standard window. In both cases the task count scales with the row
count, so the amount sorted per task does not grow with the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tailback.functions.numbers import count_at_most
from tailback.operators.evaluation import repartition_by_row_count, required_task_count

SLICE_ROWS_SETTING = "spark.tailback.sliceRows"
MIN_SLICE_ROWS = 100_000
MAX_SLICES = 16_384
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class _BoundaryAggregates(NamedTuple):
    """Aggregates that return a slice's first and last non-null values."""

    first: Callable[[Column], Column]
    last: Callable[[Column], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated in slices.

    ``within`` runs over the rows of a slice. ``summary`` aggregates a slice to one value, and
    ``across`` runs over those values to compute each slice's carry. ``merge`` combines a row's
    slice-local result with the carry, and ``finish`` converts that to the output value.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, _BoundaryAggregates], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _over_frame(
    agg_func: Callable, frame: tuple[int, int]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda column, window: agg_func(column).over(window.rowsBetween(*frame))


def _offset_function(
    value: Column | str, offset_func: Callable, summary: Callable
) -> SlicedWindowFunction:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_func(column).over(window)

    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this slice.
    wrapped = F.struct(_to_column(value).alias("boxed"))
    return SlicedWindowFunction(
        wrapped,
        apply_offset,
        summary,
        apply_offset,
        F.coalesce,
        lambda result: result["boxed"],
    )


def _running_aggregate(
    value: Column | str, agg_func: Callable, frame: tuple, merge: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        _to_column(value),
        within=_over_frame(agg_func, frame),
        summary=lambda column, _: agg_func(column),
        across=_over_frame(agg_func, _PRECEDING_FRAME),
        merge=merge,
    )


def _partition_aggregate(
    value: Column | str, agg_func: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        _to_column(value),
        within=_over_frame(agg_func, _UNBOUNDED_FRAME),
        summary=lambda column, _: agg_func(column),
        across=_over_frame(agg_func, _UNBOUNDED_FRAME),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _offset_function(
        value, F.lag, lambda column, boundary_aggs: boundary_aggs.last(column)
    )


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _offset_function(
        value, F.lead, lambda column, boundary_aggs: boundary_aggs.first(column)
    )


def last_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    last = partial(F.last, ignorenulls=True)
    return SlicedWindowFunction(
        _to_column(value),
        within=_over_frame(last, _CUMULATIVE_FRAME),
        summary=lambda column, boundary_aggs: boundary_aggs.last(column),
        across=_over_frame(last, _PRECEDING_FRAME),
        merge=F.coalesce,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row."""
    return _running_aggregate(
        value,
        F.sum,
        _CUMULATIVE_FRAME,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the window partition."""
    return running_sum(F.lit(1))


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over all rows before the current row."""
    return _running_aggregate(value, F.max, _PRECEDING_FRAME, F.greatest)


def partition_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the entire window partition."""
    return _partition_aggregate(value, F.sum)


def partition_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over the entire window partition."""
    return _partition_aggregate(value, F.max)


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the target slice size: a fraction of the average rows per task, unless configured."""
    task_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        required_task_count(spark, row_count),
    )
    default_size = max(row_count // (SLICES_PER_TASK * task_count), MIN_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default_size))),
        row_count // MAX_SLICES,
    )


class _SliceAssignment(NamedTuple):
    """Whether a row's key is skewed and, if so, its slice number, which increases with order."""

    is_heavy: Column
    number: Column


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``; null keys form their own partition.

    ``like`` is eagerly counted and sampled to size tasks and detect skewed keys. It only needs to
    resemble the DataFrames the window is applied to, with the same key and order column types, so
    a raw table can substitute for an expensive DataFrame derived from it. Rows that tie on
    ``order`` stay in one slice, so end ``order`` with a unique tiebreaker column.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._descending = descending
        self._total = like.count()
        self._slicing = self._plan_slices(like)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows before ``apply``; if no key is skewed, both share one shuffle."""
        if self._slicing:
            return df.distinct()
        return repartition_by_row_count(
            df.repartition(*self.keys), self._total, *self.keys
        ).distinct()

    def apply(self, df: DataFrame, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if not self._slicing:
            window = self._window(self.keys, self.order)
            return repartition_by_row_count(df, self._total, *self.keys).withColumns(
                {
                    name: func.finish(func.within(func.value, window))
                    for name, func in funcs.items()
                }
            )

        is_skewed, number = self._slicing
        slice_number = F.coalesce(F.when(is_skewed, number), F.lit(-1))
        sliced = df.withColumns({"_key": F.struct(*self.keys), "_slice": slice_number})
        window = self._window(["_key", "_slice"], self.order)
        local_results = {
            name: func.within(func.value, window) for name, func in funcs.items()
        }
        merged = [
            func.finish(func.merge(F.col(name), F.col(f"_carry_{name}"))).alias(name)
            for name, func in funcs.items()
        ]
        # The join reuses the window's partitioning, so the rows are shuffled only once.
        return (
            repartition_by_row_count(sliced, self._total, "_key", "_slice")
            .withColumns(local_results)
            .join(
                self._carries(sliced.filter(is_skewed), funcs),
                ["_key", "_slice"],
                "left",
            )
            .select(*df.columns, *merged)
        )

    def _window(self, keys: list[str], order: list[str]) -> WindowSpec:
        direction = F.desc if self._descending else F.asc
        return Window.partitionBy(*keys).orderBy(*map(direction, order))

    def _carries(
        self, skewed_df: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice of a skewed key, with the carry values from its other slices."""
        sort_key = F.struct(*self.order)

        def make_boundary_agg(agg_func: Callable) -> Callable[[Column], Column]:
            return lambda column: agg_func(column, F.when(column.isNotNull(), sort_key))

        low = make_boundary_agg(F.min_by)
        high = make_boundary_agg(F.max_by)
        boundary_aggs = (
            _BoundaryAggregates(high, low)
            if self._descending
            else _BoundaryAggregates(low, high)
        )
        summaries = skewed_df.groupBy("_key", "_slice").agg(
            *(
                func.summary(func.value, boundary_aggs).alias(name)
                for name, func in funcs.items()
            )
        )
        window = self._window(["_key"], ["_slice"])
        carries = [
            func.across(F.col(name), window).alias(f"_carry_{name}")
            for name, func in funcs.items()
        ]
        return summaries.select("_key", "_slice", *carries)

    def _plan_slices(self, like: DataFrame) -> _SliceAssignment | None:
        """Choose slice boundaries for keys larger than two slices; return None if there are none.

        Slice size grows with the table, so the sample has at most about
        ``MAX_SLICES * SAMPLES_PER_SLICE`` rows. Only the boundaries are collected to the driver.
        """
        slice_rows = _rows_per_slice(like.sparkSession, self._total)
        if self._total <= 2 * slice_rows:
            return None

        stride = min(SAMPLES_PER_SLICE, slice_rows)
        key_hash = F.xxhash64(*self.keys)
        sort_key = F.struct(key_hash.alias("key_hash"), *self.order)
        sample = like.select(sort_key.alias("place")).sample(
            fraction=stride / slice_rows, seed=1
        )
        boundaries = (
            sample.groupBy("place.key_hash")
            .agg(F.sort_array(F.collect_list("place")).alias("places"))
            .filter(F.size("places") > 2 * stride)
            .select(F.posexplode("places").alias("position", "place"))
            .filter((F.col("position") + 1) % stride == 0)
        )
        boundary_count, boundaries_json, skewed_hashes = boundaries.agg(
            F.count("*"),
            F.to_json(F.collect_list("place")),
            F.collect_set("place.key_hash"),
        ).first()
        if not boundary_count:
            return None

        # A single JSON literal avoids a JVM call for each of the thousands of boundaries.
        boundaries_type = ArrayType(sample.schema["place"].dataType)
        sorted_boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), boundaries_type)
        )
        is_skewed = F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, skewed_hashes))})"
        )
        return _SliceAssignment(
            is_skewed, count_at_most(sorted_boundaries, boundary_count, sort_key)
        )
