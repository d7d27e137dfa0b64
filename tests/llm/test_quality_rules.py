import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_document,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_physical_plan
from touchline.llm import queries, robust_covariance, text_statistics
from touchline.llm.quality_rules import drop_outliers, evaluate_documents
from touchline.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_c_steps(points, support_fraction):
    inliers = points
    for _ in range(50):
        centered = points - inliers.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(np.cov(inliers.T)), centered
        )
        inliers = points[np.argsort(distances)[: round(support_fraction * len(points))]]
    return inliers


def test_chi_squared_quantiles_match_published_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_covariance_tolerates_20_percent_outliers_per_group(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "BROADCAST_GROUPS", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    points = {
        group: np.vstack(
            [
                rng.multivariate_normal(mean, covariance, 1600),
                rng.normal(30, 8, (400, 3)),
            ]
        )
        for group, mean in [("a", [0, 0, 0]), ("b", [5, -5, 1])]
    }
    rows = [(group, point.tolist()) for group in points for point in points[group]] + [
        ("few", [1.0, 2.0, 3.0])
    ]
    estimates = fit_robust_covariance(
        spark.createDataFrame(rows, "group string, vector array<double>"),
        [1e-3] * 3,
        0.75,
        10,
    )
    estimates_by_group = {row.group: row for row in estimates.rows.collect()}
    assert set(estimates_by_group) == {"a", "b"}
    for group, row in estimates_by_group.items():
        inliers = reference_c_steps(points[group], 0.75)
        estimated_covariance = np.linalg.inv(np.reshape(row.precision, (3, 3)))
        assert np.allclose(row.centre, inliers.mean(axis=0), atol=0.03)
        # 1.609 is the covariance consistency factor for a 0.75 support fraction in three dimensions.
        assert np.allclose(
            estimated_covariance, 1.609 * np.cov(inliers.T), rtol=0.03, atol=0.03
        )


def test_statistics_match_reference(spark, odd_rows):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "é😀 ",
        "\n",
        "\r\n",
        "#|",
        "\u00a0",
        "\x0b",
        "\x1c",
        "\u2028",
    ]
    rows = [
        make_document(100 + n, "".join(rng.choices(fragments, k=n % 40)))
        for n in range(300)
    ] + odd_rows
    unique_words = [f"w{n}" for n in range(50)]
    rows += [
        make_document(500, " ".join(words))
        for words in (unique_words, unique_words[1:], unique_words[:25] + ["x"] * 25)
    ]
    evaluated_df = evaluate_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [(row["doc_id"], *reference_statistics(row["text"])) for row in rows]
    assert row_multiset(
        evaluated_df.select("doc_id", *STATISTICS, "kept")
    ) == row_multiset((*row, not row[-1]) for row in expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(evaluated_df))


def test_long_text_statistics_are_independent_of_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(text_statistics, "_BLOCK_CHARACTERS", 3)
    rng = random.Random(9)
    fragments = ["a ", "a ", "B ", "é😀", "\n", "\n\n", "#|\t"]
    texts_df = create_documents_df(
        spark, ["".join(rng.choices(fragments, k=n % 40)) for n in range(300)]
    ).select("doc_id", "text")
    assert row_multiset(
        text_statistics.compute_text_statistics(texts_df, long_text_bytes=0)
    ) == row_multiset(text_statistics.compute_text_statistics(texts_df))


def test_outlier_baseline_is_per_source_and_robust_to_duplicates(spark):
    def generate_table_text(seed):
        return " | ".join(generate_prose(seed).split())

    inliers = [make_document(n, generate_prose(n, 100 + n)) for n in range(240)]
    inliers += [
        make_document(1000 + n, generate_table_text(n), source=None) for n in range(60)
    ]
    inliers += [
        make_document(2000, generate_prose(1), source="tiny"),
        make_document(None, generate_junk_text(1), lang="too rare to judge"),
    ]
    outliers = [make_document(3000 + n, generate_table_text(1)) for n in range(500)]
    outliers += [
        make_document(4000, generate_prose(1), source=None),
        make_document(4001, generate_prose(1).upper(), source="tiny"),
    ]
    outliers += [make_document(5000, None), make_document(5001, "too short")]
    docs_df = with_conflicting_columns(create_documents_df(spark, inliers + outliers))
    filtered_df = drop_outliers(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df.select("doc_id", "kept")) == row_multiset(
        (row["doc_id"], "mine") for row in inliers
    )


def test_empty_tables(no_docs):
    assert evaluate_documents(no_docs).collect() == []


def test_outlier_report_agrees_with_held_out_labels(spark, larger_export):
    report = {
        row.doc_id: row
        for row in queries.outlier_verdicts(spark, larger_export).collect()
    }
    assert all(
        report[row["doc_id"]][1:7] == reference_statistics(row["text"])
        for row in read_sample_rows(larger_export)
    )
    eligible_labels = [
        row
        for row in read_sample_rows(larger_export, "labels")
        if not report[row["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    report[row["doc_id"]].kept == quality
                    for row in eligible_labels
                    if row["quality"] == quality
                ]
            )
            > 0.97
        )
