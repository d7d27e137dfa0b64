"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks with power-of-two lengths, and each chunk becomes one sequence. Chunks are
bucketed by length, and each batch is sampled from one bucket. Sequences never span documents or need padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.texts import iter_chunk_slices, unique_column_name, sanitized_text
from touchline.llm.vocabulary import Vocabulary
from touchline.session import materialise, get_shuffle_partitions

MAX_LENGTH, END_OF_DOCUMENT = 2048, 1

# Cap each bucket at 2^16 slices to bound the size of the slice offset table.
_MAX_SLICE_BITS = 16

_CHUNK_FIELDS = {
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "token_ids": "binary",
}


def compute_chunk_lengths(num_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Return `max_length` for each full chunk, then the remainder split into powers of two, longest first."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return one row per chunk, without a shuffle.

    The output columns are `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens`
    and `token_ids` (little-endian uint32); other input columns are dropped. A null or empty text produces one
    chunk containing only `end_id`. Duplicate rows and rows with a null id are chunked like any other.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    output_fields = {"doc_id": texts_df.dtypes[0][1], **_CHUNK_FIELDS}

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        end_bytes = end_id.to_bytes(4, "little")
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(pc.binary_length(batch["text"]))
        ):
            chunks = []
            for row_index, text in enumerate(sub_batch["text"].to_pylist()):
                id_bytes = np.asarray(encode(text), "<u4").tobytes() + end_bytes
                start = 0
                for length in compute_chunk_lengths(len(id_bytes) // 4, max_length):
                    chunks.append(
                        (
                            row_index,
                            start,
                            length,
                            len(id_bytes) // 4,
                            id_bytes[4 * start : 4 * (start + length)],
                        )
                    )
                    start += length
            row_indices, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [sub_batch["doc_id"].take(row_indices), *columns], list(output_fields)
            )

    return texts_df.mapInArrow(
        chunk_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()),
    )


def bucket_by_length(chunks_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a contiguous, zero-based `sequence_id` and the chunk's `offset` in its sequence, which is always 0.

    Each length gets a contiguous id range, longest first. Chunks within a range are ordered pseudo-randomly by
    `seed`, so consecutive ids form a batch. Identical chunks from duplicate rows get adjacent ids.
    """
    # The sort key is a hash, so its top bits split each bucket into even slices that can be numbered in parallel.
    slice_bits = min(
        (4 * get_shuffle_partitions(chunks_df.sparkSession)).bit_length(),
        _MAX_SLICE_BITS,
    )
    sort_hash = F.xxhash64("doc_id", "start", "doc_tokens", F.lit(seed))
    slice_col = unique_column_name(chunks_df, "slice")
    first_id_col = unique_column_name(chunks_df, "first")
    slice_id = (
        F.shiftright(sort_hash, 64 - slice_bits) - F.col("length") * 2**slice_bits
    )
    sliced_df = materialise(chunks_df).withColumn(slice_col, slice_id)

    counts_df = sliced_df.groupBy(slice_col).count()
    offsets_df = counts_df.select(
        slice_col,
        (F.sum("count").over(Window.orderBy(slice_col)) - F.col("count")).alias(
            first_id_col
        ),
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(slice_col).orderBy(sort_hash)) - 1
    )
    sequence_columns = {
        "sequence_id": F.col(first_id_col) + index_in_slice,
        "offset": F.lit(0).cast("bigint"),
    }
    return (
        sliced_df.join(F.broadcast(offsets_df), slice_col)
        .withColumns(sequence_columns)
        .drop(slice_col, first_id_col)
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return the length-bucketed chunks of all documents, with `token_ids` and their CRC-32 checksum."""
    chunks_df = tokenize_and_chunk(docs, vocabulary, max_length, end_id)
    return bucket_by_length(chunks_df).withColumn("ids_crc32", F.crc32("token_ids"))
