"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, generate_prose, read_sample_rows
from tests.support import row_multiset
from touchline.llm import crf, queries
from touchline.llm.pii import (
    PATTERN_KINDS,
    find_pii,
    find_pattern_spans,
    redact_pii,
    train_tagger,
)
from touchline.llm.pii_examples import generate_training_examples
from touchline.llm.spans import SPANS_TYPE, sort_by_start


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


def reference_matches(text):
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return sort_by_start(
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )


def make_random_sequences():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    offsets = np.cumsum([0, 3, 1, 5, 2, 5, 4])
    features = rng.integers(0, 6, (2, offsets[-1]))
    scores = model.token_scores(features)
    scores_by_sequence = [
        {
            path: scores[np.arange(start, end), path].sum()
            + sum(model.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for start, end in pairwise(offsets)
    ]
    return model, features, np.isin(np.arange(offsets[-1]), offsets), scores_by_sequence


def test_viterbi_matches_brute_force():
    model, features, is_sequence_start, scores_by_sequence = make_random_sequences()
    assert model.decode(features, is_sequence_start).tolist() == [
        label
        for path_scores in scores_by_sequence
        for label in max(path_scores, key=path_scores.get)
    ]


def test_forward_backward_matches_brute_force():
    model, features, is_sequence_start, scores_by_sequence = make_random_sequences()
    expected_marginals = []
    expected_transitions = np.zeros((3, 3))
    for path_scores in scores_by_sequence:
        probabilities = (
            np.exp(list(path_scores.values()))
            / np.exp(list(path_scores.values())).sum()
        )
        expected_marginals.extend(
            np.einsum(
                "p,ptl->tl", probabilities, np.eye(3)[np.array(list(path_scores))]
            )
        )
        for path, probability in zip(path_scores, probabilities):
            for transition in pairwise(path):
                expected_transitions[transition] += probability
    order, steps = crf._pack_sequences(is_sequence_start)
    actual_marginals, actual_transitions = crf._compute_marginals(
        model, features[:, order], steps
    )
    assert np.allclose(
        actual_marginals, np.array(expected_marginals)[order]
    ) and np.allclose(actual_transitions, expected_transitions)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_training_examples(spark, 1000, seed=99).collect()
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.spans([example.text for example in examples]))
        for span in spans
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_redacts_handwritten_examples(spark, tagger):
    cases = {
        "😀 Yesterday Dr. Imogen Quill wrote from i.quill@example.org.": "😀 Yesterday Dr. [NAME] wrote from [EMAIL].",
        "The tenant lives at 742 Larkspur Street and was born on 04/07/1961.": (
            "The tenant lives at [ADDRESS] and was born on [BIRTH_DATE]."
        ),
        "Questions? Call (555) 010-0199 or +1 (555) 010-0142 now": "Questions? Call [LOCAL_PHONE] or [PHONE] now",
        "Bitte an Frau Ödön Weißling senden.\nSSN: 000-12-3456": "Bitte an Frau [NAME] senden.\nSSN: [ID_NUMBER]",
        "Reply to renée.weiß@example.org by noon.": "Reply to [MAILBOX] by noon.",
        "Ask quill [at] example [dot] com for tickets": "Ask [MAILBOX] for tickets",
        "Tickets are sold on www.example.org/shop from today.": None,
        "Paid with 4111 1111 1111 1111 from 192.0.2.7": "Paid with [CARD] from [IP]",
        "The Northern League began on 12 March 2019. Version 2.0 has 300 pages.": None,
    }
    redacted_df = redact_pii(create_documents_df(spark, cases), tagger)
    assert row_multiset(redacted_df.select("text")) == row_multiset(
        (expected or original,) for original, expected in cases.items()
    )


def test_learns_custom_entity_type_and_tolerates_malformed_labels(spark):
    rows = [(f"player {n:04d}X scored {n}", [("licence", 7, 12)]) for n in range(30)]
    rows += [
        (None, None),
        ("", [("licence", 3, 9)]),
        ("no one", [None, (None, 0, 2), ("licence", None, 1)]),
    ] * 2
    labelled_df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    assert train_tagger(labelled_df).spans(["player 9876Z scored 4"]) == [
        [("licence", 7, 12)]
    ]
    assert train_tagger(labelled_df.limit(0)).spans(["Dr. Imogen Quill", ""]) == [
        [],
        [],
    ]


def test_span_offsets_are_correct_at_end_of_long_line(tagger):
    text = generate_prose(1, 100_000).replace("\n", " ") + " and Mrs. Imogen Quill"
    assert tagger.spans(["short", text])[1][-1] == ("name", len(text) - 12, len(text))


def test_span_is_not_split_at_sequence_boundary(tagger):
    text = "word " * 2045 + "Mrs. Imogen Quill wrote"
    assert [text[start:end] for _, start, end in tagger.spans([text])[0]] == [
        "Imogen Quill"
    ]


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "@x.y",
    " ",
    "-",
    "+",
    "1",
    "+44",
    "255.",
    "256.",
    "007.",
    "4111",
    "0000",
    "(5)",
    "é",
]


@settings(max_examples=600, derandomize=True, database=None, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sort_by_start(find_pattern_spans(text)) == reference_matches(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "+1", "a@", "@a.b", pytest.param("9" * 5000 + ".", id="huge")],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    list(find_pattern_spans(unit * (1_000_000 // len(unit))))
    assert time.process_time() - start_time < 10


def test_edge_case_and_empty_inputs(odd_docs, odd_rows, no_docs, tagger):
    pii_df = find_pii(odd_docs, tagger)
    assert pii_df.columns == odd_docs.columns
    assert row_multiset(pii_df.select("doc_id", "personal_data")) == row_multiset(
        (row["doc_id"], []) for row in odd_rows
    )
    assert row_multiset(redact_pii(odd_docs, tagger)) == row_multiset(odd_docs)
    assert find_pii(no_docs, tagger).collect() == []


def test_report_includes_all_pattern_matches_with_few_false_positives(
    spark, larger_export
):
    report = {
        row.doc_id: row
        for row in queries.personal_data_scan(spark, larger_export).collect()
    }
    num_docs_with_extra_spans = 0
    for doc in read_sample_rows(larger_export):
        row, spans = report[doc["doc_id"]], reference_matches(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        num_docs_with_extra_spans += row.spans != ",".join(formatted_spans)
    assert num_docs_with_extra_spans < 0.01 * len(report)
