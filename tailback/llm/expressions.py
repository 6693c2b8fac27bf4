"""Column expressions that scale to very long arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.functions.binding import let

_POWERS_OF_TWO = f"array({', '.join(str(2**power) for power in reversed(range(31)))})"


def _strides(array: Column) -> Column:
    """Return the powers of two up to roughly the array's size, in descending order."""
    count = F.ceil(F.log2(F.size(array) + 1.5)).cast("int")
    return F.slice(F.expr(_POWERS_OF_TWO), -count, count)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so this uses a Hillis-Steele scan with log n passes instead.
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    return let(
        numbers.cast("array<bigint>"),
        lambda xs: F.aggregate(_strides(xs), xs, scan_step),
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains a value, using binary search.

    Both arguments are evaluated multiple times.
    """

    def search_step(pos: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_array, pos + stride - 1) <= value
        return F.when(can_advance, pos + stride).otherwise(pos)

    upper_bound = F.aggregate(_strides(sorted_array), F.lit(0), search_step)
    return F.get(sorted_array, upper_bound - 1).eqNullSafe(value)
