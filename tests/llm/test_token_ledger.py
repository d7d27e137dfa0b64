import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import make_document, create_documents_df, generate_prose
from tests.support import row_multiset
from touchline.llm.token_ledger import TokenLedger
from touchline.llm.vocabulary import Vocabulary
from touchline.sources.folders import Folder


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_token_totals(rows, vocabulary):
    encode = vocabulary.encoder()
    totals = defaultdict(lambda: np.zeros(3, int))
    for row in rows:
        text = row["text"] or ""
        totals[row["source"], row["lang"], vocabulary.version] += (
            1,
            len(text.encode()),
            len(encode(text)),
        )
    return [(*group, *sums.tolist()) for group, sums in totals.items()]


def test_totals_match_full_recompute_after_each_batch(spark, ledger, vocabulary):
    rng = random.Random(4)
    corpus = {}
    expected_by_batch = {}
    for batch_id in ("one", "two", "three", "four"):
        upserts = [
            make_document(
                n,
                generate_prose(rng.random(), 20),
                rng.choice(["en", None]),
                rng.choice(["a", "b", None]),
            )
            for n in rng.sample(range(20), 8)
        ]
        deletes = [make_document(n, None) for n in rng.sample(range(25), 5)]
        corpus.update((row["doc_id"], row) for row in upserts)
        for row in deletes:
            corpus.pop(row["doc_id"], None)
        assert ledger.commit(
            batch_id,
            create_documents_df(spark, upserts),
            create_documents_df(spark, deletes * 2),
            [vocabulary],
        )
        expected_by_batch[batch_id] = row_multiset(
            reference_token_totals(corpus.values(), vocabulary)
        )
    assert {
        batch_id: row_multiset(ledger.totals(batch_id)) for batch_id in ledger.batches()
    } == expected_by_batch


def test_batch_commits_exactly_once_after_failed_attempt(
    spark, ledger, vocabulary, monkeypatch, tmp_path
):
    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    rows = [make_document(None, "no id"), make_document(1, "some words")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", raise_storage_error)
        ledger.commit(
            "first", create_documents_df(spark, rows), vocabularies=[vocabulary]
        )
    assert ledger.batches() == [] and ledger.totals().isEmpty()

    assert ledger.commit(
        "first", create_documents_df(spark, rows), vocabularies=[vocabulary]
    )
    reopened_ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    assert not reopened_ledger.commit(
        "first", create_documents_df(spark, rows), vocabularies=[vocabulary]
    )
    assert row_multiset(reopened_ledger.totals()) == row_multiset(
        reference_token_totals(rows, vocabulary)
    )


def test_upsert_affects_given_vocabularies_and_delete_affects_all(
    spark, ledger, vocabulary
):
    other_vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    original_doc = make_document(1, generate_prose(1))
    deleted_doc = make_document(2, generate_prose(2), source="closed")
    updated_doc = make_document(1, "Short now.")
    ledger.commit(
        "both",
        create_documents_df(spark, [original_doc, deleted_doc]),
        vocabularies=[vocabulary, other_vocabulary],
    )
    ledger.commit(
        "one",
        create_documents_df(spark, [updated_doc]),
        create_documents_df(spark, [deleted_doc]),
        [other_vocabulary],
    )
    assert row_multiset(ledger.totals()) == row_multiset(
        reference_token_totals([original_doc], vocabulary)
        + reference_token_totals([updated_doc], other_vocabulary)
    )


def test_edge_case_and_empty_tables(ledger, vocabulary, odd_docs, odd_rows, no_docs):
    ledger.commit("nothing", no_docs, no_docs, [vocabulary])
    assert ledger.totals().isEmpty()
    ledger.commit("odd", odd_docs, vocabularies=[vocabulary])
    longest_duplicate = max(
        (row for row in odd_rows if row["doc_id"] == 9),
        key=lambda row: len(row["text"].encode()),
    )
    assert row_multiset(ledger.totals()) == row_multiset(
        reference_token_totals(
            [longest_duplicate, *(r for r in odd_rows if r["doc_id"] != 9)], vocabulary
        )
    )
    ledger.commit("withdrawn", deletes=odd_docs)
    assert row_multiset(ledger.totals()) == row_multiset(
        reference_token_totals(
            [row for row in odd_rows if row["doc_id"] is None], vocabulary
        )
    )


def test_rejects_path_traversal_in_batch_id(ledger):
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit("../elsewhere")
