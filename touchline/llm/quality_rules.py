"""Rejecting documents whose statistics are far from those usual in their language and source.

Two fixed rules come first: a document needs 50 words, and no more than half of them may be repetition. The
others are described by a vector of transformed statistics. Each language and source gets a robust centre and
covariance, which junk cannot drag towards itself, and a document is rejected by its Mahalanobis distance from
them. Everything runs in SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.robust_covariance import (
    CovarianceEstimates,
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from touchline.llm.text_statistics import STATISTICS, compute_text_statistics
from touchline.llm.texts import unique_column_name, sanitized_text
from touchline.session import materialise, staging

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# The coordinates of a document's vector, each with the spread that counts as normal in any group. The arcsine
# of the root evens out the variance of a share.
_FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


@dataclass(frozen=True)
class OutlierRule:
    """How strict the rule is.

    Attributes:
        support: The share of a group that is taken to be sound.
        quantile: The share of normally distributed vectors that would be kept.
        min_group_size: The distinct vectors that an estimate needs. A smaller group is judged by its whole
            language, and if that is too small as well, by the fixed rules alone.
    """

    support: float = 0.75
    quantile: float = 0.9999
    min_group_size: int = 50


def evaluate_documents(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Return for every row its `doc_id`, `text_statistics` and verdict, and no other column. Texts are read once.

    The verdict is `base_failed`, `distance` (null if the row was not judged by one) and `kept`.

    Null and empty texts count 0 throughout and fail. A null `lang` or `source` is a value of its own. Equal
    vectors count once in an estimate, so a flood of copies cannot become the norm, and get the same verdict.
    """
    return _evaluate_quality(docs, F.col("doc_id"), rule).select(
        "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_outliers(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Keep the rows that `judge_documents` keeps."""
    identity = F.to_json(
        F.struct("doc_id", "lang", "source", F.xxhash64("text").alias("text"))
    )
    key = unique_column_name(docs, "identity")
    rejected = materialise(
        _evaluate_quality(docs, identity.alias(key), rule)
        .where("NOT kept")
        .select(key)
        .distinct()
    )
    return docs.join(rejected, identity == F.col(key), "left_anti")


def _evaluate_quality(docs: DataFrame, carried: Column, rule: OutlierRule) -> DataFrame:
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    groups = F.to_json(F.array(lang, source)).alias("own_group"), F.to_json(
        F.array(lang)
    ).alias("language")
    measured = compute_text_statistics(
        docs.select(carried, *groups, sanitized_text().alias("text"))
    )
    return _apply_outlier_rule(measured, _fit_outlier_model(measured, rule), rule)


def _with_quality_features(measured: DataFrame) -> DataFrame:
    fails = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    vector = f"if({fails}, NULL, array({', '.join(_FEATURES)}))"
    return measured.selectExpr("*", f"{fails} AS base_failed", f"{vector} AS vector")


def _fit_outlier_model(measured: DataFrame, rule: OutlierRule) -> CovarianceEstimates:
    passed = _with_quality_features(measured).where("NOT base_failed")
    vectors = passed.selectExpr(
        "explode(array(own_group, language)) AS group", "vector"
    ).distinct()
    with staging(measured.sparkSession) as stage:
        return fit_robust_covariance(
            stage(vectors), list(_FEATURES.values()), rule.support, rule.min_group_size
        )


def _apply_outlier_rule(
    measured: DataFrame, estimates: CovarianceEstimates, rule: OutlierRule
) -> DataFrame:
    rows = _with_quality_features(measured).withColumn(
        "distance", F.lit(None).cast("double")
    )
    distance = F.coalesce(
        "distance", F.sqrt(squared_mahalanobis_distance(len(_FEATURES)))
    )
    for key in ("own_group", "language"):
        rows = estimates.joined_to(rows.withColumnRenamed(key, "group"), "left")
        rows = rows.withColumn("distance", distance).drop(*estimates.rows.columns)
    limit = chi_squared_quantile(rule.quantile, len(_FEATURES)) ** 0.5
    return rows.withColumn(
        "kept",
        ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True)),
    )
