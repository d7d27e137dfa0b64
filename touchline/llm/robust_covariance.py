"""Minimum covariance determinant estimates for any number of groups at once, in SQL functions only.

The estimate is the mean and covariance of that share of a group's vectors whose covariance has the least
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the vectors nearest to
the present estimate, estimate again, and repeat until the determinant stops falling. Two starts are followed,
the classical estimate and the coordinate-wise median, and the lower determinant wins. A fixed variance is added
to each coordinate (Boudt et al., 2020), so a group that is constant in one still has an inverse.

No step sorts a group or brings it to one task. Vectors are summed into thin rings of distance before the
shuffle, and the rings are then taken from the inside out.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join
from touchline.session import materialise, staging

# Estimates of up to this many groups, at about a kilobyte each, are broadcast. More are joined by a shuffle.
BROADCAST_GROUPS = 20_000

_RINGS_PER_DOUBLING = 32
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CovarianceEstimates:
    """A row per `group` with its `centre` and its inverse covariance `precision`, row by row in one array."""

    rows: DataFrame
    groups: int

    def joined_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.groups <= BROADCAST_GROUPS:
            return rows.join(F.broadcast(self.rows), "group", how)
        return skew_join(rows, self.rows, ["group"], how)


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of `vector` from `centre` under `precision`."""
    offsets = [f"(vector[{i}] - centre[{i}])" for i in range(size)]
    terms = [
        f"{1 if i == j else 2} * precision[{i * size + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    return F.expr(f"abs({' + '.join(terms)})")


def chi_squared_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 100.0 + 10 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, freedom) < share
            else (low, middle)
        )
    return low


def fit_robust_covariance(
    vectors: DataFrame,
    resolutions: Sequence[float],
    support: float,
    min_size: int,
    max_steps: int = 30,
) -> CovarianceEstimates:
    """Estimate every `group` that has at least `min_size` rows, from all of its `vector`s.

    Args:
        resolutions: For each coordinate, the standard deviation that is added to every group's own.
        support: The share of a group that its estimate rests on; the rest may be outliers.
    """
    if not 0.5 <= support <= 1 or min(resolutions) <= 0:
        raise ValueError(
            "support must be from 0.5 to 1, and resolutions must be positive"
        )
    size = len(resolutions)
    with staging(vectors.sparkSession) as stage:
        # A task then holds few groups, so that its sums are few.
        vectors = stage(
            vectors.repartitionByRange(
                "group", F.xxhash64("vector")
            ).sortWithinPartitions("group")
        )
        trials = stage(
            _with_precision_matrix(
                _initialize_estimates(vectors, size).where(
                    F.col("members") >= min_size
                ),
                resolutions,
            )
        )
        groups = trials.where("start = 'mean'").count()
        for _ in range(max_steps):
            measured = CovarianceEstimates(trials, groups).joined_to(vectors)
            trials = stage(
                _with_precision_matrix(
                    _run_c_step(measured, size, support), resolutions
                )
            )
            if trials.where(f"abs(log_det - last_log_det) > {_TOLERANCE}").isEmpty():
                break

        best = F.min(F.struct("log_det", "centre", "covariance")).alias("best")
        # The inner share of a normal distribution is narrower than the whole by this factor.
        widening = support / _chi_squared_cdf(
            chi_squared_quantile(support, size), size + 2
        )
        widened = F.transform("best.covariance", lambda entry: entry * widening).alias(
            "covariance"
        )
        chosen = _with_precision_matrix(
            trials.groupBy("group").agg(best).select("group", "best.centre", widened),
            resolutions,
        )
        return CovarianceEstimates(
            materialise(chosen.select("group", "centre", "precision")), groups
        )


def _moment_terms(size: int) -> dict[str, str]:
    """Return, by name, the terms whose sums give a mean and a covariance."""
    pairs = combinations_with_replacement(range(size), 2)
    return {
        "n": "1",
        **{f"s{i}": f"vector[{i}]" for i in range(size)},
        **{f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _moments_sql(size: int) -> list[str]:
    """Return the SQL of `centre` and `covariance` over the sums of the `_products`."""
    entries = (
        f"(s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
        for i, j in product(range(size), repeat=2)
    )
    means = (f"s{i} / n" for i in range(size))
    return [
        f"array({', '.join(means)}) AS centre",
        f"array({', '.join(entries)}) AS covariance",
    ]


def _initialize_estimates(vectors: DataFrame, size: int) -> DataFrame:
    # The medians are of rounded values, which bounds their state. They only say where to start.
    medians = ", ".join(f"median(rint(vector[{i}] * 200)) / 200" for i in range(size))
    sums = [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]
    summed = vectors.groupBy("group").agg(*sums, F.expr(f"array({medians}) AS medians"))
    return summed.selectExpr("group", "n", "medians", *_moments_sql(size)).selectExpr(
        "group",
        "n AS members",
        """stack(2, 'mean', centre, covariance, 'median', medians, transform(covariance, entry -> 0 * entry))
            AS (start, centre, covariance)""",
    )


def _run_c_step(measured: DataFrame, size: int, support: float) -> DataFrame:
    """Estimate again from the nearest vectors. The ring in which the support ends counts in proportion."""
    trial = ("group", "start", "members", "log_det")
    products = _moment_terms(size)
    ring = F.floor(
        _RINGS_PER_DOUBLING * F.log2(1e-3 + squared_mahalanobis_distance(size))
    ).alias("ring")
    inside = "sum(n) OVER (PARTITION BY `group`, start ORDER BY ring) - n"
    return (
        measured.groupBy(*trial, ring)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in products.items()))
        .selectExpr(
            "*", f"least(1D, ({support}D * members - ({inside})) / n) AS weight"
        )
        .where("weight > 0")
        .groupBy(*trial)
        .agg(*(F.expr(f"sum(weight * {name}) AS {name}") for name in products))
        .selectExpr(
            "group", "start", "members", "log_det AS last_log_det", *_moments_sql(size)
        )
    )


def _with_precision_matrix(
    estimates: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Add `precision` and `log_det` of the regularised covariance, by sweeping each pivot in turn."""
    size = len(resolutions)
    ridge = ", ".join(
        f"{resolutions[i] ** 2 * (i == j)}D" for i, j in product(range(size), repeat=2)
    )
    row = f"int(at DIV {size})"
    column = f"at % {size}"
    pivot = f"done.matrix[k * {size + 1}]"
    swept = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('matrix', zip_with(covariance, array({ridge}), (a, b) -> a + b), 'log_det', 0D),
            (done, k) -> named_struct(
                'matrix', transform(done.matrix, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN entry / {pivot}
                    ELSE entry - done.matrix[{row} * {size} + k] * done.matrix[k * {size} + {column}] / {pivot}
                END),
                'log_det', done.log_det + ln({pivot})))"""
    results = {
        "precision": F.expr("transform(swept.matrix, entry -> -entry)"),
        "log_det": F.col("swept.log_det"),
    }
    return (
        estimates.withColumn("swept", F.expr(swept)).withColumns(results).drop("swept")
    )


def _chi_squared_cdf(value: float, freedom: int) -> float:
    """The chi-squared distribution function, by the series of the lower incomplete gamma function."""
    shape, half = freedom / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(500)
    )
