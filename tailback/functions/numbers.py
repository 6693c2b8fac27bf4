"""Integer arithmetic and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.functions.binding import let

# Prevents overflow in bigint sums that are later subtracted from each other.
WIDE_INTEGER = "decimal(38,0)"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide, rounding toward negative infinity. Exact for any bigint."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def null_if_negative(column: str) -> Column:
    """Replace negative values, which the feed uses as sentinels, with null."""
    return F.when(F.col(column) >= 0, F.col(column))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def count_at_most(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count elements <= ``value`` by binary search of an ascending array up to ``max_length`` long."""
    strides = F.lit(
        [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            can_advance = F.get(sorted_array, count + stride - 1) <= target
            return F.when(can_advance, count + stride).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, binary_search)
