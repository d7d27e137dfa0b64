import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from touchline.session import materialise

QUESTION = generate_prose(500, 30)

# Dummy credential for testing.
PASSWORD = "password=not-a-real-password"


def write_corpus(corpus_dir, rows, labels=(), benchmark_rows=()):
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "labels": pa.Table.from_pylist(
            list(labels), pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
        ),
        "benchmark": pa.Table.from_pylist(
            list(benchmark_rows),
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, odd_rows, vocabulary
):
    clean_rows = [make_document(100 + n, generate_prose(100 + n)) for n in range(90)]
    low_quality_rows = [
        make_document(200 + n, generate_junk_text(200 + n)) for n in range(60)
    ]
    duplicate_rows = [
        make_document(300, generate_prose(300, 6000)),
        make_document(301, generate_prose(300, 6000) + " coda"),
        make_document(302, generate_prose(100)),
    ]
    overlap_rows = [
        make_document(400, f"{generate_prose(400)} {QUESTION}"),
        make_document(401, f"{generate_prose(401, 1000)} {QUESTION}"),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        *overlap_rows,
        make_document(402, f"{generate_prose(402)} {PASSWORD}"),
        *odd_rows,
    ]
    labels = (
        {"doc_id": row["doc_id"], "quality": int(row in clean_rows)}
        for row in clean_rows + low_quality_rows
    )
    corpus_dir = write_corpus(
        tmp_path, rows, labels, [{"item_id": 1, "text": QUESTION}]
    )

    docs = input_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_by_stage = {}
    remaining_ids = {row["doc_id"] for row in rows} - {
        row["doc_id"] for row in odd_rows
    }
    for name, stage in cleaning_stages:
        docs = materialise(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        output_rows = docs.select("doc_id", "text").collect()
        dropped_by_stage[name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "quality_classifier": {row["doc_id"] for row in low_quality_rows},
        "simhash_near_dedup": {301, 302},
        "benchmark_decontamination": {400},
        "secret_scans": set(),
    }
    assert dict(output_rows)[402] == f"{generate_prose(402)} [REDACTED]"

    encode = vocabulary.encoder()
    chunks = pack(spark, docs, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(encode(row.text or "")) + 1 for row in output_rows
    )
    redacted_token_bytes = b"".join(
        chunk.token_ids for chunk in sorted(c for c in chunks if c.doc_id == 402)
    )
    assert np.frombuffer(redacted_token_bytes, "<u4").tolist() == [
        *encode(dict(output_rows)[402]),
        1,
    ]


def test_drops_only_duplicates_without_labels_or_benchmark(spark, tmp_path, odd_rows):
    first_chunks = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, odd_rows))
        .where("start = 0")
        .collect()
    )
    assert len(first_chunks) == 11 and [
        chunk.doc_tokens for chunk in first_chunks if chunk.doc_id == 1
    ] == [1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
