import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_prose, read_sample_rows
from tests.support import row_multiset
from touchline.llm import queries
from touchline.llm.packing import (
    tokenize_and_chunk,
    pack_documents,
    compute_chunk_lengths,
)
from touchline.llm.vocabulary import DEFAULT_VOCABULARY_FILE


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


def reference_chunks(rows, tokenize):
    for row in rows:
        token_ids = np.array([*tokenize(row["text"]), 1], "<u4")
        start = 0
        while start < len(token_ids):
            length = min(2048, 2 ** int(np.log2(len(token_ids) - start)))
            yield row["doc_id"], start, length, zlib.crc32(
                token_ids[start : start + length].tobytes()
            ), len(token_ids)
            start += length


def test_chunk_lengths_follow_binary_decomposition():
    assert compute_chunk_lengths(2 * 2048 + 13) == [2048, 2048, 8, 4, 1]
    assert (
        compute_chunk_lengths(2048) == [2048] and len(compute_chunk_lengths(2047)) == 11
    )


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(
    parts=st.lists(
        st.text(max_size=5)
        | st.sampled_from([" ", "  ", "\n", "'s", "the", "ing", "<|endoftext|>"])
    )
)
def test_token_ids_match_reference_tokenizer(encode, plain_ids, parts):
    assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encodes_long_whitespace_run(encode):
    assert len(encode(" " * 1_100_000 + "x")) == 1_100_000


def test_chunks_reconstruct_documents_regardless_of_partitioning(
    spark, vocabulary, plain_ids
):
    texts = [generate_prose(n, 3 * n) for n in range(40)]
    docs = create_documents_df(spark, texts)
    chunks = pack_documents(docs, vocabulary, max_length=64, end_id=7).collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and chunk.length in (
            1,
            2,
            4,
            8,
            16,
            32,
            64,
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert tokens_by_doc == {n: [*plain_ids(text), 7] for n, text in enumerate(texts)}
    assert row_multiset(
        pack_documents(docs.repartition(3), vocabulary, max_length=64, end_id=7)
    ) == row_multiset(chunks)


def test_edge_case_and_empty_inputs(odd_docs, odd_rows, no_docs, vocabulary, plain_ids):
    packed = pack_documents(odd_docs, vocabulary).toArrow()
    chunk_metadata = packed.select(
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    )
    assert row_multiset(chunk_metadata) == row_multiset(
        reference_chunks(odd_rows, plain_ids)
    )
    assert sorted(packed["sequence_id"].to_pylist()) == list(range(len(packed)))
    assert pack_documents(no_docs, vocabulary).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(odd_docs, vocabulary, max_length=1000)


def test_plan_assigns_one_sequence_per_chunk_by_descending_length(
    spark, sample_export, plain_ids
):
    plan = sorted(
        queries.packing_plan(spark, sample_export).collect(),
        key=lambda chunk: chunk.sequence_id,
    )
    assert row_multiset(chunk[:5] for chunk in plan) == row_multiset(
        reference_chunks(read_sample_rows(sample_export), plain_ids)
    )
    assert [chunk[5:] for chunk in plan] == [(n, 0) for n in range(len(plan))]
    assert all(np.diff([chunk.length for chunk in plan]) <= 0)
