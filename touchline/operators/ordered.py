"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, and one hot key (a cup, a default match id
or the unknown team) can hold a third of a table. This module range-partitions an oversized group
into consecutive *slices*. The window runs per slice, and each slice resumes from a one-row summary
of the preceding slices. The results match those of a plain window, which is used directly if no group
is oversized. Slice boundaries are chosen by sampling, which affects load balance but never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.columns import pushdown_barrier, all_not_null
from touchline.functions.times import MICROSECOND_FORMAT
from touchline.session import get_shuffle_partitions

# Session config key for the minimum planned number of rows per slice.
MIN_SLICE_ROWS = "spark.touchline.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_MAX_SLICES = 10_000
_JSON_OPTIONS = {"timestampNTZFormat": MICROSECOND_FORMAT}
_SLICE, _SORT_KEY = "_slice", "_sort_key_"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be resumed from one slice to the next.

    Attributes:
        inside: Computes the value over a window containing a single slice.
        summary: Aggregates a slice, given its `inside` column and a function that returns a
            column's value from the slice's last row.
        before: Combines the summaries of the preceding slices, over a window of a group's summaries.
        resume: Combines `before`, which is null in a group's first slice, with `inside`.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Callable[[Column], Column]], Column]
    before: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, Column], Column]


def _build_running_aggregate(
    value: Column, aggregate: Callable, resume: Callable
) -> RunningAggregate:
    start = Window.unboundedPreceding
    return RunningAggregate(
        inside=lambda window: aggregate(value).over(window.rowsBetween(start, 0)),
        summary=lambda inside, last_value: aggregate(value),
        before=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(start, -1)
        ),
        resume=resume,
    )


def total(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, up to and including the current row."""
    return _build_running_aggregate(
        value, F.sum, lambda before, inside: F.coalesce(before, F.lit(0)) + inside
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row."""
    return _build_running_aggregate(value, F.max, F.greatest)


def lag_struct(*columns: Column | str) -> RunningAggregate:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    value = F.struct(*columns)
    return RunningAggregate(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda inside, last_value: last_value(value),
        before=lambda summary, summary_window: F.lag(summary).over(summary_window),
        resume=lambda before, inside: F.coalesce(inside, before),
    )


def collect_recent(value: Column, length: int) -> RunningAggregate:
    """Collect a non-null value from the last `length` rows, including the current row, newest first."""

    def collect_newest_first(
        column: Column, window: WindowSpec, start: int, end: int
    ) -> Column:
        return F.reverse(F.collect_list(column).over(window.rowsBetween(start, end)))

    return RunningAggregate(
        inside=lambda window: collect_newest_first(value, window, 1 - length, 0),
        summary=lambda inside, last_value: last_value(inside),
        before=lambda summary, summary_window: F.flatten(
            collect_newest_first(summary, summary_window, -length, -1)
        ),
        resume=lambda before, inside: F.coalesce(
            F.slice(F.concat(inside, before), 1, length), inside
        ),
    )


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order a column ascending with nulls last."""
    return [F.isnull(column), F.col(column)]


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with grouping keys and a sort order, where oversized groups are split into slices."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool

    def running(
        self, *, backwards: bool = False, **aggregates: RunningAggregate
    ) -> "OrderedGroups":
        """Add one column per running aggregate, evaluated in sort order, or in reverse if `backwards`."""
        direction = F.desc if backwards else F.asc
        partition_keys = [*self._keys, _SLICE] if self._is_sliced else self._keys
        window = Window.partitionBy(*partition_keys).orderBy(
            *map(direction, self._order)
        )
        df = self._rows.withColumns(
            {name: agg.inside(window) for name, agg in aggregates.items()}
        )
        if not self._is_sliced:
            return replace(self, _rows=df)

        def last_value(value: Column) -> Column:
            return (F.min_by if backwards else F.max_by)(value, F.struct(*self._order))

        summary_window = Window.partitionBy(*self._keys).orderBy(direction(_SLICE))
        summaries = [
            agg.summary(F.col(name), last_value).alias(name)
            for name, agg in aggregates.items()
        ]
        prefix_columns = {
            f"_before_{name}": agg.before(F.col(name), summary_window)
            for name, agg in aggregates.items()
        }
        prefix_aggregates = (
            df.where(all_not_null(_SLICE))
            .groupBy(*self._keys, _SLICE)
            .agg(*summaries)
            .withColumns(prefix_columns)
            .select(_SLICE, *prefix_columns)
        )
        # Safe to broadcast: there are at most two slices per boundary and at most _MAX_SLICES boundaries.
        df = df.join(F.broadcast(prefix_aggregates), _SLICE, "left").withColumns(
            {
                name: agg.resume(F.col(f"_before_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=df.drop(*prefix_columns))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows by `condition`. Subsequent aggregates see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop(
            _SLICE, *(key for key in self._order if key.startswith(_SORT_KEY))
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` and sort each group by `order_by`, ascending with nulls first.

    `df` is computed and shuffled once, however many times `running` is called. Choosing slice boundaries
    takes two narrow passes beforehand. If `df` is expensive to compute, checkpoint it, or pass a cheaper
    DataFrame with a similar distribution of keys and sort values as `sample_from`.
    """
    groups = _build_sliced_groups(df, keys, order_by, sample_from)
    if not groups._is_sliced:
        return groups
    shuffled = groups._rows.repartition(*keys, _SLICE)
    # This always-true filter blocks predicate pushdown and column pruning. The windows and the slice
    # summaries therefore plan an identical shuffle exchange, which Spark runs once and reuses.
    barrier = (F.spark_partition_id() >= 0) | (F.xxhash64("*") == 0)
    return replace(groups, _rows=shuffled.where(barrier))


def _build_sliced_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sample_from: DataFrame | None = None,
    size: int | None = None,
) -> OrderedGroups:
    sort_exprs = {
        f"{_SORT_KEY}{i}": column
        for i, column in enumerate(order_by)
        if isinstance(column, Column)
    }
    order_by = [
        column if isinstance(column, str) else f"{_SORT_KEY}{i}"
        for i, column in enumerate(order_by)
    ]
    range_key = F.struct(
        F.struct(F.lit(0), *keys).alias("group"), F.struct(*order_by).alias("order")
    )
    range_keys = (
        (df if sample_from is None else sample_from)
        .withColumns(sort_exprs)
        .select(range_key.alias("point"))
    )
    df = df.withColumns(sort_exprs)
    boundaries = _choose_slice_boundaries(
        range_keys, range_keys.count() if size is None else size
    )
    return OrderedGroups(
        _with_slice_ids(df, range_key, boundaries) if boundaries else df,
        keys,
        order_by,
        bool(boundaries),
    )


def _choose_slice_boundaries(range_keys: DataFrame, size: int) -> list[dict]:
    """Return the `point` values at which to split oversized groups, as parsed JSON."""
    spark = range_keys.sparkSession
    num_slices = min(
        size // int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))),
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []

    stride = min(_SAMPLES_PER_SLICE, size // num_slices)
    sample = range_keys.sample(fraction=stride * num_slices / size, seed=0)
    quantiles_expr = F.filter(
        F.sort_array(F.collect_list("point")), lambda _, i: i % stride == 0
    )
    quantiles = json.loads(
        sample.select(F.to_json(quantiles_expr, _JSON_OPTIONS)).first()[0]
    )

    # A group that spans two consecutive quantiles is larger than a slice. Other groups are not split.
    groups = [None, *(quantile["group"] for quantile in quantiles), None]
    return [
        boundary
        for i, boundary in enumerate(quantiles)
        if boundary["group"] in (groups[i], groups[i + 2])
    ]


def _with_slice_ids(
    df: DataFrame, range_key: Column, boundaries: list[dict]
) -> DataFrame:
    """Assign ordered slice ids to the rows of split groups; rows in other groups get null.

    Uses binary search to count the boundaries at or before each row. Each step is a separate projection,
    because higher-order functions do not support codegen and run many times slower.
    """
    [(_, key_type)] = df.select(range_key).dtypes
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(json.dumps(boundaries)), f"array<{key_type}>", _JSON_OPTIONS)
    )
    search_df = df.withColumns(
        {
            "_cuts": sorted_boundaries,
            "_point": range_key.cast(key_type),
            "_passed": F.lit(0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        next_index = f"_passed + {1 << bit}"
        step_sql = (
            f"if(try_element_at(_cuts, {next_index}) <= _point, {next_index}, _passed)"
        )
        search_df = search_df.withColumn("_passed", F.expr(step_sql))
    slice_id_sql = """
        CASE _point.group WHEN get(_cuts, _passed - 1).group THEN 2 * _passed
                          WHEN get(_cuts, _passed).group THEN 2 * _passed + 1 END"""
    return search_df.select(
        *df.columns, pushdown_barrier(**{_SLICE: F.expr(slice_id_sql)})
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `line`, the 1-based row number within each group. With no keys, all rows form one group."""
    # When `df` is cheap to read, slice row counts come from a narrow scan rather than from the shuffle.
    groups = (
        _build_sliced_groups(df, keys, order_by)
        if sample_from is None
        else build_ordered_groups(df, keys, order_by, sample_from)
    )
    return groups.running(line=running_count()).rows()


def with_serial_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int, size: int | None = None
) -> DataFrame:
    """Add a sequential `id` starting at `last_id + 1`, ordered by `order_by`.

    If the row count is known, pass it as `size` to skip a `count()`.
    """
    numbered = (
        _build_sliced_groups(df, [], order_by, size=size)
        .running(line=running_count())
        .rows()
    )
    return numbered.withColumn("id", F.col("line") + last_id).drop("line")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    history_order: Sequence[str],
    strictly_before: bool = False,
    sample_history: bool = True,
) -> DataFrame:
    """Add `latest`: a struct of the latest `history` row with matching keys at or before `time_column`.

    `strictly_before` excludes history rows with an equal time. `history_order` lists the history's time
    column followed by its tie-breakers. Null keys and times never match. The inputs are unioned and
    sorted together, which avoids a range join. Disable `sample_history` if `history` is expensive to
    compute and its keys and times are distributed like those of `df`.
    """
    value_columns = [
        column for column in history.columns if column not in (*keys, *history_order)
    ]
    # `_is_later` orders history and probe rows with equal times. `_hash` only lets a slice boundary split ties.
    history_entries = history.where(all_not_null(*keys, history_order[0])).select(
        *keys,
        F.col(history_order[0]).alias(time_column),
        F.lit(strictly_before).alias("_is_later"),
        F.xxhash64(*history_order).alias("_hash"),
        F.struct(*history_order, *value_columns).alias("_entry"),
    )
    probes = df.withColumns(
        {"_is_later": F.lit(not strictly_before), "_hash": F.xxhash64(*df.columns)}
    )
    combined = probes.unionByName(history_entries, allowMissingColumns=True)
    sample_from = (
        combined
        if sample_history
        else probes.withColumn("_is_later", F.explode(F.lit([False, True])))
    )
    return (
        build_ordered_groups(
            combined, keys, [time_column, "_is_later", "_hash"], sample_from
        )
        .running(latest=running_max(F.col("_entry")))
        .where(F.isnull("_entry"))
        .rows()
        .select(*df.columns, "latest")
    )
