import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_physical_plan
from touchline.llm import decontamination, queries
from touchline.llm.decontamination import (
    cut_benchmark_passages,
    drop_contaminated,
    find_contamination,
)

QUESTION = "Which of the 3 rivers flows north past the old mill of Überdorf today"


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def reference_overlap(text, benchmark_rows, window_words=13):
    ids_by_ngram = defaultdict(set)
    for item_id, item in benchmark_rows:
        size = min(len(item := split_words(item)), window_words)
        for start in range(len(item) - size + 1 if size else 0):
            ids_by_ngram[tuple(item[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        0 < len(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def collect_overlaps(overlaps_df):
    return row_multiset(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


@pytest.mark.parametrize("broadcast_bytes", [10_000, 90])
def test_overlaps_match_reference_regardless_of_broadcast_size(spark, broadcast_bytes):
    rng = random.Random(6)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" _\n-")
            for _ in range(num_words)
        )

    benchmark_rows = [(n, generate_text(rng.randint(2, 9))) for n in range(5, 20)] + [
        (None, generate_text(3)),
        (9, generate_text(3)),
        (1, None),
    ]
    texts = [generate_text(rng.randint(0, 60)) for _ in range(150)]
    overlaps_df = find_contamination(
        create_documents_df(spark, texts),
        items(spark, benchmark_rows),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_overlaps(overlaps_df) == row_multiset(
        (n, *reference_overlap(text, benchmark_rows, 4)) for n, text in enumerate(texts)
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "slice_hasher",
        lambda _: lambda starts, _: np.zeros(len(starts), np.uint64),
    )
    windows = decontamination._WindowSet.of([("1", b"one two"), ("2", b"two one")], 13)
    overlaps = decontamination._compute_overlaps(
        [b"one three one", b"two", b"One, two!"], [None] * 3, windows
    )
    assert overlaps == [(3, 0, [], []), (1, 0, [], []), (2, 2, ["1"], [(0, 8, 0, 2)])]


def test_contamination_requires_five_percent_overlap_and_full_window(spark):
    texts = [
        f"{QUESTION.title()}? {generate_prose(1, 266)}",
        f"{QUESTION} {generate_prose(1, 267)}",
        " ".join(QUESTION.split()[:12]),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, texts), items(spark, [(1, QUESTION)])
    )
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        [(1, texts[1]), (2, texts[2])]
    )


def test_removes_passages_by_code_point_offset(spark):
    docs = create_documents_df(
        spark,
        [f"😀 é, {QUESTION}! Then ({QUESTION.replace(' ', ' - ')})", "clean", None],
    )
    clean_df = cut_benchmark_passages(docs, items(spark, [(1, QUESTION)]))
    assert row_multiset(clean_df.select("text", "n_chars")) == row_multiset(
        [("😀 é, ! Then ()", 14), ("clean", 5), (None, None)]
    )


def test_edge_case_and_empty_inputs(spark, odd_docs, odd_rows, no_docs):
    long_doc_words = generate_prose(11, 110_000).split()
    benchmark_rows = [
        (10, " ".join(long_doc_words[99_950:100_050])),
        (9, " ".join(long_doc_words[-20:])),
        (3, "ONE"),
        (3, "ONE"),
        (4, "?"),
        (5, ""),
    ]
    benchmark_df = items(spark, benchmark_rows)
    expected = [
        (row["doc_id"], *reference_overlap(row["text"], benchmark_rows))
        for row in odd_rows
    ]
    assert collect_overlaps(find_contamination(odd_docs, benchmark_df)) == row_multiset(
        expected
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert row_multiset(clean_df) == row_multiset(
        odd_docs.where("NOT doc_id <=> 4")
    ) and "Exchange" not in get_physical_plan(clean_df)
    assert row_multiset(
        drop_contaminated(odd_docs, benchmark_df.limit(0))
    ) == row_multiset(odd_docs)
    assert find_contamination(no_docs, benchmark_df).collect() == []


def test_overlap_report_matches_reference_sql(spark, sample_export):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_export}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    actual = queries.benchmark_overlap(spark, sample_export).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected) and any(
        expected["contaminated"].to_pylist()
    )
