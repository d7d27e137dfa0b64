"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpointed, ensure_parallelism

_RADIUS_GROWTH_FACTOR = 2.5
_CELL_LOAD_FACTOR = 5


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """For each point's `key`, return the `place`, `neighbour` and `distance` of its `k` nearest neighbours.

    Points are joined to those in the same and adjacent grid cells, which finds all neighbours within
    one cell width. The search starts on a grid fine enough to cap the points per cell; locations with
    too few neighbours are retried on a coarser one. Those locations are sparse, so each point joins to
    a bounded number of them per grid, however skewed the data is. Points with identical coordinates
    share a single search.
    """
    num_nearest = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy(*axes).orderBy(key))
    # Keep at most `num_nearest` points per location, since any more would only add ties.
    candidates = checkpointed(
        points.select(
            F.col(key).alias("neighbour"), *axes, duplicate_rank.alias("twin")
        ).where(F.col("twin") <= num_nearest)
    )
    num_candidates = candidates.count()
    is_complete = F.size("found") >= min(num_nearest, num_candidates)

    radius = _choose_cell_width(
        candidates, axes, num_candidates, _CELL_LOAD_FACTOR * num_nearest
    )
    pending = ensure_parallelism(candidates).where("twin = 1")
    completed = []
    while not completed or not pending.isEmpty():
        results = checkpointed(
            _find_nearest_within_radius(pending, candidates, axes, radius, num_nearest)
        )
        completed.append(results.where(is_complete))
        pending = results.where(~is_complete)
        radius = radius * _RADIUS_GROWTH_FACTOR

    neighbours = F.filter(
        "found", lambda candidate: candidate["neighbour"] != F.col(key)
    )
    return (
        points.join(reduce(DataFrame.union, completed), list(axes))
        .select(key, F.posexplode(F.slice(neighbours, 1, k)))
        .select(key, (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance")
    )


def _get_cell_index(axis: str, width: float) -> Column:
    return F.floor(F.col(axis) / width)


def _choose_cell_width(
    points: DataFrame, axes: Sequence[str], num_points: int, cell_capacity: int
) -> float:
    """Return a cell width at which no cell holds more than `cell_capacity` points."""
    width = (cell_capacity / max(num_points, 1)) ** (1 / len(axes))
    while True:
        cell_counts = points.groupBy(
            *(_get_cell_index(axis, width) for axis in axes)
        ).count()
        max_count = cell_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= cell_capacity or width < 1e-12:
            return width
        width *= 0.8 * (cell_capacity / max_count) ** (1 / len(axes))


def _find_nearest_within_radius(
    locations: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    radius: float,
    num_nearest: int,
) -> DataFrame:
    """Return a `found` array per location of up to `num_nearest` candidates within `radius`, nearest first."""
    offsets_sql = ", ".join(
        f"array({', '.join(offset)})"
        for offset in product(("-1", "0", "1"), repeat=len(axes))
    )
    cell_columns = [f"cell_{axis}" for axis in axes]
    probes = locations.selectExpr(
        *axes, f"explode(array({offsets_sql})) AS shift"
    ).withColumns(
        {
            cell_columns[i]: _get_cell_index(axis, radius) + F.col("shift")[i]
            for i, axis in enumerate(axes)
        }
    )
    indexed_candidates = candidates.select(
        "neighbour",
        *(F.col(axis).alias(f"other_{axis}") for axis in axes),
        *(
            _get_cell_index(axis, radius).alias(cell_column)
            for axis, cell_column in zip(axes, cell_columns)
        ),
    )
    distance = F.sqrt(sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in axes))
    distance_window = Window.partitionBy(*axes).orderBy("distance", "neighbour")
    return (
        probes.join(indexed_candidates, cell_columns)
        .withColumn("distance", distance)
        .where(F.col("distance") <= radius)
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= num_nearest)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "found"
            )
        )
    )
