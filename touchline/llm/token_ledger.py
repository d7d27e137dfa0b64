"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch of changes is written to a temporary directory and committed by renaming it:

    00000002.takedowns/journal   signed counts: -1 for retractions, +1 for additions
    00000002.takedowns/totals    the previous totals plus this batch's aggregated journal

A batch tokenizes only its own texts. A document's previous counts are the sum of its journal rows.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import sanitized_text
from touchline.llm.vocabulary import Vocabulary
from touchline.session import staging
from touchline.sources.folders import Folder

_GROUP_KEYS = ("source", "lang", "tokenizer")
_MEASURES = ("documents", "bytes", "tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents bigint, bytes bigint, tokens bigint"
_JOURNAL_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BATCH_DIR_PATTERN = re.compile(rf"\d+\.({_BATCH_ID_PATTERN.pattern})")


def token_count(vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in `text`, or 0 if it is null or empty."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return F.arrow_udf(count_tokens, "bigint")(sanitized_text())


class TokenLedger:
    """A token ledger stored under `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(self._batch_paths())

    def totals(self, as_of_batch: str | None = None) -> DataFrame:
        """Return `documents`, `bytes` and `tokens` by `source`, `lang` and `tokenizer` as of the given batch.

        Defaults to the latest batch. A null source or language is its own group. Groups with no documents are omitted.
        """
        paths = self._batch_paths()
        return self._read(
            [paths[as_of_batch]] if as_of_batch else list(paths.values())[-1:],
            "totals",
            _TOTALS_SCHEMA,
        )

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        vocabularies: Sequence[Vocabulary] = (),
    ) -> bool:
        """Apply a batch atomically. If `batch_id` is already committed, do nothing and return False.

        Args:
            upserts: New and updated documents, with `source` and `lang`. Each is tokenized with all of the
                `vocabularies`, replacing its previous counts for those versions; other versions are unchanged.
                Rows are deduplicated by `doc_id`, keeping the one with the most bytes, then the most tokens.
                Rows with a null ID are all counted, and cannot be updated or deleted.
            deletes: `doc_id` values to remove from all versions. Unknown and null IDs are ignored, and a delete
                takes precedence over an upsert in the same batch.
        """
        if not _BATCH_ID_PATTERN.fullmatch(batch_id):
            raise ValueError("a batch id consists of letters, digits, _ and -")
        if upserts is not None and not vocabularies:
            raise ValueError("upserts need a vocabulary to be counted with")
        paths = self._batch_paths()
        if batch_id in paths:
            return False

        empty_df = self._read([], "journal", _JOURNAL_SCHEMA)
        deleted_ids_df = (
            (empty_df if deletes is None else deletes)
            .select(F.col("doc_id").cast("bigint"))
            .distinct()
        )
        temp_dir = self._folder.child(f"_writing-{uuid.uuid4().hex}")
        with staging(self._spark) as stage:
            deleted_ids_df = (
                deleted_ids_df if deletes is None else stage(deleted_ids_df)
            )
            counts_df = (
                empty_df
                if upserts is None
                else stage(_count_document_tokens(upserts, vocabularies))
            )
            additions_df = _deduplicate_counts(counts_df).join(
                deleted_ids_df, "doc_id", "left_anti"
            )
            # Deletes get a null tokenizer, which matches all tokenizer versions.
            changed_keys_df = counts_df.select("doc_id", "tokenizer").unionByName(
                deleted_ids_df, allowMissingColumns=True
            )
            journal_df = (
                additions_df.unionByName(
                    self._withdrawn(changed_keys_df, list(paths.values()))
                )
                if paths
                else additions_df
            )
            sorted_df = (
                stage(journal_df)
                .repartitionByRange("doc_id")
                .sortWithinPartitions("doc_id")
            )
            sorted_df.write.parquet(f"{temp_dir.path}/journal")
        deltas_df = self._read([temp_dir.path], "journal", _JOURNAL_SCHEMA).drop(
            "doc_id"
        )
        _sum_measures(self.totals().unionByName(deltas_df), _GROUP_KEYS).write.parquet(
            f"{temp_dir.path}/totals"
        )
        temp_dir.rename(self._folder.child(f"{len(paths) + 1:08d}.{batch_id}"))
        return True

    def _withdrawn(self, changed_keys_df: DataFrame, paths: list[str]) -> DataFrame:
        """Return retraction rows that negate the current counts of the changed documents.

        The journal is sorted by `doc_id`, so files outside the batch's ID range are skipped.
        """
        changed_keys_df = changed_keys_df.where(F.isnotnull("doc_id")).toDF(
            "touched_id", "touched_version"
        )
        min_id, max_id = changed_keys_df.agg(
            F.min("touched_id"), F.max("touched_id")
        ).first()
        history_df = self._read(paths, "journal", _JOURNAL_SCHEMA).where(
            F.col("doc_id").between(min_id, max_id)
        )
        join_condition = F.expr(
            "doc_id = touched_id AND (touched_version IS NULL OR touched_version = tokenizer)"
        )
        current_df = _sum_measures(
            history_df.join(changed_keys_df.distinct(), join_condition, "left_semi"),
            ("doc_id", *_GROUP_KEYS),
        )
        return current_df.withColumns(
            {measure: -F.col(measure) for measure in _MEASURES}
        )

    def _batch_paths(self) -> dict[str, str]:
        matches = filter(None, map(_BATCH_DIR_PATTERN.fullmatch, self._folder.names()))
        return {match[1]: f"{self._folder.path}/{match[0]}" for match in matches}

    def _read(self, batch_paths: list[str], table: str, schema: str) -> DataFrame:
        if not batch_paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{path}/{table}" for path in batch_paths)
        )


def _count_document_tokens(
    docs_df: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    vocabularies_by_version = {
        vocabulary.version: vocabulary for vocabulary in vocabularies
    }
    count_structs = [
        F.struct(
            F.lit(version).alias("tokenizer"), token_count(vocabulary).alias("tokens")
        )
        for version, vocabulary in vocabularies_by_version.items()
    ]
    return docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(1).cast("bigint").alias("documents"),
        F.octet_length(sanitized_text()).cast("bigint").alias("bytes"),
        F.inline(F.array(*count_structs)),
    )


def _deduplicate_counts(counts_df: DataFrame) -> DataFrame:
    max_record = F.max(
        F.struct("bytes", "tokens", "source", "lang", "documents")
    ).alias("winner")
    deduplicated_df = (
        counts_df.where(F.isnotnull("doc_id"))
        .groupBy("doc_id", "tokenizer")
        .agg(max_record)
    )
    null_id_df = _sum_measures(
        counts_df.where(F.isnull("doc_id")), ("doc_id", *_GROUP_KEYS)
    )
    return null_id_df.unionByName(
        deduplicated_df.select("doc_id", "tokenizer", "winner.*")
    )


def _sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [F.sum(measure).alias(measure) for measure in _MEASURES]
    return df.groupBy(*keys).agg(*sum_exprs).where("documents != 0")
