import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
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
from touchline.llm import quality_classifier, queries
from touchline.llm.quality_classifier import (
    drop_low_quality,
    score_documents,
    train_classifier,
)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_documents_df(
        spark,
        [
            make_document(n, generate_prose(n) if n % 4 else generate_junk_text(n))
            for n in range(400)
        ],
    )
    return train_classifier(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(500)]), sample_rows=150
    )


def test_classifier_scores_full_text(spark, classifier):
    texts = [
        generate_prose(900),
        generate_junk_text(901),
        f"{generate_prose(902, 500)} {generate_junk_text(903, 20_000)}",
        f"{generate_junk_text(904, 500)} {generate_prose(905, 20_000)}",
    ]
    assert row_multiset(
        drop_low_quality(create_documents_df(spark, texts), classifier).select("doc_id")
    ) == row_multiset([(0,), (3,)])


def test_keeps_good_documents_with_footer_common_in_low_quality_ones(spark):
    footer = " ".join(generate_prose(1000, 40).split())
    good_texts = [
        f"{generate_prose(n)}\n{footer}" if n < 4 else generate_prose(n)
        for n in range(600)
    ]
    train_df = create_documents_df(
        spark,
        [*good_texts, *(f"{generate_junk_text(n)}\n{footer}" for n in range(600, 700))],
    )
    classifier = train_classifier(
        train_df, labels(spark, [(n, int(n < 600)) for n in range(700)])
    )
    test_df = create_documents_df(
        spark,
        [
            f"{generate_prose(900, 30)}\n{footer}",
            f"{generate_junk_text(901)}\n{footer}",
        ],
    )
    assert row_multiset(
        drop_low_quality(test_df, classifier).select("doc_id")
    ) == row_multiset([(0,)])


def test_calibration_recovers_logistic_parameters_from_biased_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(0.03, 0.05, 60_000)
    is_good = rng.random(len(margins)) < 1 / (1 + np.exp(-(40 * margins + 1)))
    sample_indices = np.concatenate(
        [np.flatnonzero(is_good)[:5000], np.flatnonzero(~is_good)[:5000]]
    )
    coefficients = quality_classifier._calibrate(
        margins[sample_indices],
        is_good[sample_indices].astype(int),
        tuple(np.bincount(is_good)),
    )
    assert coefficients == pytest.approx((40, 1), rel=0.08)


def test_edge_case_and_empty_inputs(odd_docs, odd_rows, no_docs, classifier):
    scored_rows = (
        score_documents(odd_docs, classifier)
        .select("text", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == len(odd_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )
    assert len({(text or "", score) for text, score, _ in scored_rows}) == len(
        {text or "" for text, _, _ in scored_rows}
    )
    filtered_df = drop_low_quality(odd_docs, classifier)
    assert row_multiset(filtered_df.select("text", "Score")) == row_multiset(
        (text, "mine") for text, _, predicted in scored_rows if predicted
    )
    assert (
        filtered_df.columns == odd_docs.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert score_documents(no_docs, classifier).collect() == []


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.5), ([(7, 1), (8, 1), (8, 1), (99, 0), (None, 0), (4, None)], 0.75)],
)
def test_score_falls_back_to_prior_when_class_is_missing(spark, odd_docs, rows, score):
    scored_df = score_documents(
        odd_docs, train_classifier(odd_docs, labels(spark, rows))
    )
    assert set(row_multiset(scored_df.select("score"))) == {(score,)}


def test_trains_on_small_edge_case_dataset(spark, odd_docs):
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (3, 0),
            (4, 0),
            (4, 1),
            (5, 7),
            (7, 1),
            (8, 1),
            (9, 1),
            (2**63 - 1, 1),
        ],
    )
    assert (
        score_documents(odd_docs, train_classifier(odd_docs, labels_df))
        .where("score BETWEEN 0 AND 1")
        .count()
        == 16
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_export, tmp_path):
    report = {
        row.doc_id: row
        for row in queries.quality_scores(spark, larger_export).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report.items()
    )
    label_rows = read_sample_rows(larger_export, "labels")
    held_out = [row for row in label_rows if report[row["doc_id"]].held_out]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    report[r["doc_id"]].predicted == quality
                    for r in held_out
                    if r["quality"] == quality
                ]
            )
            > 0.8
        )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    reordered_rows = [
        {**row, "lang": "xx", "source": "other"}
        for row in reversed(read_sample_rows(larger_export))
    ]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(reordered_rows), tmp_path / "documents.parquet")
    assert row_multiset(queries.quality_scores(spark, str(tmp_path))) == row_multiset(
        report.values()
    )
