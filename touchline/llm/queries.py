"""Reports that apply each operator to a whole corpus: a folder with `documents.parquet` and its companions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    credentials,
    decontamination,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from touchline.llm.pii_examples import generate_training_examples
from touchline.llm.texts import text_bytes
from touchline.llm.vocabulary import Vocabulary
from touchline.session import materialise, ensure_parallelism

NUM_SHARDS = 40

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of the pattern matches, and all spans."""
    secrets_df = credentials.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(secrets_df, "secrets", credentials.PATTERN_KINDS)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, and all spans."""
    pii_df = pii.find_pii(
        read_documents(spark, data_dir),
        pii.train_tagger(generate_training_examples(spark)),
    )
    return _build_span_report(pii_df, "personal_data", pii.PATTERN_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, checksum, shard and slot, and its shard if the shard count grew by one."""
    entries_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        materialise(entries_df), NUM_SHARDS, order=["doc_id", "text_crc32", "size"]
    )
    return sharded_df.withColumn(
        "grown_shard", sharding.compute_shard_id(sharded_df, NUM_SHARDS + 1)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the number of benchmark items it matches."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed rules and the outlier rule."""
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good, from a classifier trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    classifier = quality_classifier.train_classifier(
        docs, read_training_labels(spark, data_dir)
    )
    scored_df = quality_classifier.score_documents(docs, classifier)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training sequence to its source document chunk, with a checksum in place of the token ids."""
    chunks_df = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), Vocabulary.load()
    )
    checksums_df = chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packing.bucket_by_length(checksums_df)


def _build_span_report(
    df: DataFrame, spans_col: str, pattern_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE item_id IS NULL
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
), runs AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
"""
