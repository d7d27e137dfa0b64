"""Small general-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this is pushed down to file scans."""
    return all_of(F.col(column).isNotNull() for column in columns)


def pushdown_barrier(**exprs: Column) -> Column:
    """Project `exprs` as named columns while blocking predicate pushdown through them.

    The optimizer would otherwise inline an expensive expression into every filter that uses its result.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )
