"""Preprocess raw documents into training sequences.

    spark-submit corpus_pipeline.py <corpus directory> <new output directory>

The corpus directory contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage consumes
the output of the previous stage, and all but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.credentials import redact_secrets
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.packing import pack_documents
from touchline.llm.quality_classifier import drop_low_quality, train_classifier
from touchline.llm.queries import read_table, read_training_labels
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.vocabulary import Vocabulary
from touchline.session import build_session, materialise, ensure_parallelism, staging


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the compression classifier on the labelled documents and filter out low-quality documents.

    Null and empty texts are scored like any other. Unless both classes have labels, all texts get the same score.
    """
    return drop_low_quality(
        docs, train_classifier(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the lowest ID in each group.

    Texts with no words form a single group, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update `n_chars`. Rows without credentials are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into power-of-two-length sequences. An empty document has length 1."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materialising each result in the shared directory, and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with staging(spark) as stage:
        for _, clean in cleaning_stages:
            docs = stage(clean(spark, ensure_parallelism(docs), sf_dir))
        return materialise(pack(spark, ensure_parallelism(docs), sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into training sequences."
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
