"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text's *margin* is its compressed size with the
bad dictionary minus its size with the good one, per byte of text. Platt scaling (Platt, 1999), fitted on labelled
texts held out from both dictionaries, converts the margin into the probability that the text is good.
"""

from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import filter_on_computed, apply_text_udf, text_bytes
from touchline.session import staging

THRESHOLD = 0.3

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary's effect.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES, _MATCH_BYTES = 64, 8
_SLOPE_PENALTY = 0.01
_BAD, _GOOD = 0, 1

# Smooth each margin with this many pseudo-bytes at the mean margin, so very short texts cannot get extreme values.
_PRIOR_BYTES = 128.0


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-class dictionaries, the mean margin of the calibration set, and the Platt scaling coefficients."""

    bad: bytes = b""
    good: bytes = b""
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def size_difference(self) -> Column:
        """Return the total bytes saved by compressing `text` with the good dictionary instead of the bad one."""

        def compute_size_differences(texts: list[bytes]) -> list[int]:
            compress_bad = _create_compressor(self.bad).compress
            compress_good = _create_compressor(self.good).compress
            return [
                sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in _split_blocks(text)
                )
                for text in texts
            ]

        return apply_text_udf(compute_size_differences, "bigint", text_bytes())

    def score(self) -> Column:
        """Return the probability that `text` is good. The score depends on no other column."""
        margin = _smoothed_margin(
            self.size_difference(), F.length(text_bytes()), self.usual_margin
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def train_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 5000,
    max_dictionary_lines: int = 20_000,
    dictionary_bytes: int = 32 * 1024,
) -> CompressionClassifier:
    """Train on the documents whose `doc_id` has a `quality` of 0 (bad) or 1 (good) in `labels_df`.

    Other label values and labels with no matching document are ignored. Conflicting labels resolve to bad, and
    duplicate ids resolve to the maximum text. If either class is missing, every text gets the same score: the
    smoothed fraction of good labels, or 0.5 if there are no labels. The result is independent of row order.

    Args:
        sample_rows: Maximum number of documents per class, sampled by id hash. A hash of the text assigns
            two thirds of them to dictionary training and the rest to calibration.
        max_dictionary_lines: Maximum number of distinct lines used to train each dictionary, sampled from
            anywhere in the training texts. Lines over a kilobyte are split and count as several.
    """
    doc_labels_df = (
        labels_df.where(F.col("quality").isin(_BAD, _GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    with staging(docs.sparkSession) as stage:
        doc_labels_df = stage(
            doc_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_sizes = doc_labels_df.agg(
            *(F.count_if(F.col("label") == label) for label in (_BAD, _GOOD))
        ).first()
        if not all(class_sizes):
            return CompressionClassifier(intercept=_prior_log_odds(class_sizes))

        sample_df = stage(
            docs.select("doc_id", "text")
            .join(
                F.broadcast(_sample_per_class(doc_labels_df, "doc_id", sample_rows)),
                "doc_id",
            )
            .groupBy("doc_id", "label")
            .agg(F.max(text_bytes()).alias("text"))
        )
        is_calibration = F.pmod(F.xxhash64("text"), 3) == 0
        lines_df = stage(_deduplicate_lines(sample_df.where(~is_calibration)))
        sampled_lines = sorted(
            _sample_per_class(lines_df, "line", max_dictionary_lines).collect(),
            key=lambda row: row.draw,
        )
        lines_by_class = (
            [row.line for row in sampled_lines if row.label == label]
            for label in (_BAD, _GOOD)
        )
        classifier = CompressionClassifier(
            *(_train_dictionary(lines, dictionary_bytes) for lines in lines_by_class)
        )
        calibration_rows = (
            sample_df.where(is_calibration)
            .select(classifier.size_difference(), F.length("text"), "label")
            .collect()
        )
    differences, lengths, labels = (
        np.array(sorted(calibration_rows), int).reshape(-1, 3).T
    )
    mean_margin = float(differences.sum() / max(lengths.sum(), 1))
    slope, intercept = _calibrate(
        _smoothed_margin(differences, lengths, mean_margin), labels, class_sizes
    )
    return replace(
        classifier, usual_margin=mean_margin, slope=slope, intercept=intercept
    )


def score_documents(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least `threshold`, else 0), without a shuffle.

    Null and empty texts carry no signal, so they are scored at the mean margin. Identical texts get equal scores.
    """
    scored_df = docs.withColumn("score", classifier.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which `score_documents` predicts 1."""
    return filter_on_computed(
        docs, classifier.score(), lambda score: score >= threshold
    )


def _smoothed_margin(
    difference: Column | np.ndarray, length: Column | np.ndarray, mean_margin: float
) -> Column | np.ndarray:
    return (difference + _PRIOR_BYTES * mean_margin) / (length + _PRIOR_BYTES)


def _sample_per_class(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows per class with the lowest hash of `key_col`, which is added as `draw`."""
    df = df.withColumn("draw", F.xxhash64(key_col))
    bad_df, good_df = (
        df.where(F.col("label") == label).orderBy("draw").limit(sample_size)
        for label in (_BAD, _GOOD)
    )
    return bad_df.union(good_df)


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[offset : offset + _BLOCK_BYTES]
        for offset in range(0, len(text), _BLOCK_BYTES)
    ]


def _deduplicate_lines(sample_df: DataFrame) -> DataFrame:
    """Return one row per distinct `line`, with `label` set to good if it appears in any good text.

    Good and bad documents share boilerplate such as notices and footers. Including it in the bad dictionary
    would cause every short document that contains it to be classified as bad.
    """

    def split_lines(texts: list[bytes]) -> list[list[bytes]]:
        return [
            [
                block
                for line in set(text.splitlines())
                for block in _split_blocks(line + b"\n")
            ]
            for text in texts
        ]

    lines_df = sample_df.withColumn(
        "lines", apply_text_udf(split_lines, "array<binary>", F.col("text"))
    )
    return (
        lines_df.select("label", F.explode("lines").alias("line"))
        .groupBy("line")
        .agg(F.max("label").alias("label"))
    )


def _train_dictionary(lines: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw content if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, lines, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(lines)


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_kwargs = (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False, write_dict_id=False, **dict_kwargs
    )


def _prior_log_odds(class_sizes: tuple[int, int]) -> float:
    return float(np.log((class_sizes[_GOOD] + 1) / (class_sizes[_BAD] + 1)))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: tuple[int, int]
) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins by Newton's method, and return its slope and intercept.

    The classes were sampled separately, so they are reweighted to their proportions in the full label set.
    """
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return 0.0, _prior_log_odds(class_sizes)
    weights = (np.array(class_sizes) / sum(class_sizes) * len(labels) / counts)[labels]
    design = np.column_stack([margins, np.ones(len(labels))])
    # A weak L2 penalty keeps the slope finite when the classes are perfectly separable.
    penalty = np.diag([_SLOPE_PENALTY * margins.var() + 1e-9, 1e-9])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + coefs @ penalty @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefs
        )
        coefs = min(
            (coefs - step * step_size for step_size in (1, 1 / 2, 1 / 8, 1 / 64, 0)),
            key=loss,
        )
    return float(coefs[0]), float(coefs[1])
