"""Joins that stay balanced when the join keys are skewed.

No join in the library forces a broadcast of unbounded data. Spark broadcasts a side that it finds to be
small, and otherwise shuffles both sides and splits any skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that adaptive query execution (AQE) can always split a hot key.

    Spark skips skew join optimisation if one side is already partitioned by the keys (e.g. an aggregate), or
    if the next operator would reuse the join's partitioning. A redundant join key prevents both cases.
    """
    extra_key = {
        "_key_hash": F.xxhash64(
            *(F.col(key).try_cast(left.schema[key].dataType) for key in keys)
        )
    }
    joined = left.withColumns(extra_key).join(
        right.withColumns(extra_key), [*keys, *extra_key], how
    )
    return joined.drop(*extra_key)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose `keys` occur in `right`, using null-safe equality."""
    return _filter_by_keys(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose `keys` do not occur in `right`, using null-safe equality.

    `right` is expected to have one row per key.
    """
    return _filter_by_keys(left, right, keys, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))
    return left.join(
        right_keys,
        F.expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )
