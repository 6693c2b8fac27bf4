"""Multi-column predicates and comparisons."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return all_of(F.col(column).isNotNull() for column in columns)


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of fields that differ between two struct columns.

    The comparison is null-safe and NaN equals NaN. Matching structs yield an empty string.
    """
    diff_exprs = (
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')"
        for name in sorted(fields)
    )
    return F.concat_ws(",", *map(F.expr, diff_exprs))
