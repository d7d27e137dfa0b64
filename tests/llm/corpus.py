"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "secrets personal_data fingerprint component_id label shard slot line row tokens bytes n_words n_hit "
    "contaminated kept group vector words start length offset sequence_id Score predicted quality "
    "_value_0 _text_0 _overlap_0 _identity_0 _copy_0 _slice a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za lé rü".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    return (
        random.Random(seed)
        .choice([" | ", "$$$ ", "### "])
        .join(generate_prose(seed, num_words).split())
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def create_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Create a documents DataFrame. Rows given as a string or None use their index as `doc_id`."""
    rows = [
        row if isinstance(row, dict) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\v\f"),
        make_document(4, "one"),
        make_document(5, "Two\u00a0words ÉÀ"),
        make_document(6, "\x00 😀 日本語 \u2028 İK\u212a <|endoftext|> it's"),
        make_document(7, generate_prose(7), lang=None),
        make_document(8, generate_prose(8), source=None),
        make_document(9, generate_prose(9)),
        make_document(9, generate_prose(9)),
        make_document(9, generate_prose(10)),
        make_document(-(2**63), generate_prose(9)),
        make_document(2**63 - 1, generate_prose(11, 110_000)),
        make_document(None, generate_prose(12)),
        make_document(None, generate_prose(13)),
        make_document(None, None, None, None),
    ]


def read_sample_rows(export_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()
