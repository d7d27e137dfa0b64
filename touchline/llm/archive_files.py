"""Read and write web archive files (concatenated records) using Spark's built-in file sources."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.texts import apply_text_udf
from touchline.sources.folders import Folder

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 * 1024**2
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's URL (`file`) and `content`. Files excluded by a filter on `file` are never opened."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file"), "content")
    )


def read_records(
    files: DataFrame,
    parse: Callable[[BinaryIO], Iterator[dict]],
    columns_ddl: str,
    skip_offsets: Column | None = None,
) -> DataFrame:
    """Parse each plain or gzipped file with `parse` and return its records with `file`, `offset` and `error`.

    Each task holds one raw file in memory, and decompresses and emits its records a few megabytes at a time.
    If decompression fails, a final row for that file reports the error. `skip_offsets` is a per-file array of
    record offsets to exclude.
    """
    schema = StructType.fromDDL(
        f"file string, offset bigint, {columns_ddl}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_records(content: pa.Buffer) -> Iterator[dict]:
        stream = io.BufferedReader(pa.BufferReader(content))
        try:
            yield from parse(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"error": "bad_compression"}

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content, offsets in zip(
                batch["file"].to_pylist(), batch["content"], batch["skipped"]
            ):
                rows = []
                flushed_offset = 0
                excluded_offsets = set(offsets.as_py() or ())
                for record in iter_records(content.as_buffer()):
                    if record.get("offset") in excluded_offsets:
                        continue
                    rows.append({"file": file, **record})
                    if record.get("offset", 0) - flushed_offset > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, flushed_offset = [], record["offset"]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    skip_offsets = (
        F.lit(None).cast("array<bigint>") if skip_offsets is None else skip_offsets
    )
    return files.select("file", "content", skip_offsets.alias("skipped")).mapInArrow(
        parse_files, schema
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid over-allocating when `length` exceeds the file size."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_message(block: bytes, is_http: bool) -> dict:
    """Split a record's content into `http_headers` (including the terminating blank line) and `payload`."""
    if not (is_http and block.startswith(b"HTTP/")):
        return {"http_headers": b"", "payload": block}
    separator = _END_OF_HTTP_HEADERS.search(block)
    payload_start = separator.end() if separator else len(block)
    return {"http_headers": block[:payload_start], "payload": block[payload_start:]}


def write_records(
    data: DataFrame | Iterable[DataFrame],
    record: Column,
    path: str,
    suffix: str,
    gzip_level: int = 1,
) -> None:
    """Write the binary `record` column to a new directory, with one file per task and one gzip member per record.

    Multiple DataFrames are written sequentially. The directory only appears once the write is complete.
    """

    def compress_records(records: list[bytes]) -> list[bytes]:
        # Spark's text writer passes bytes through and appends a separator, which supplies each member's trailing
        # zero byte. Records of 16 MB or more have no trailing zero, so an empty member is appended to them.
        members = (gzip.compress(content, gzip_level, mtime=0) for content in records)
        return [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]

    dfs = iter([data] if isinstance(data, DataFrame) else data)
    first_df = next(dfs)
    target_dir = Folder(first_df.sparkSession, path)
    if target_dir.exists():
        raise FileExistsError(target_dir.path)
    temp_dir = Folder(
        first_df.sparkSession, f"{target_dir.path}.writing-{uuid.uuid4().hex}"
    )
    for df in chain([first_df], dfs):
        writer = df.select(
            apply_text_udf(compress_records, "binary", record).cast("string")
        ).write.mode("append")
        writer.option("maxRecordsPerFile", 0).text(
            temp_dir.path, compression="none", lineSep="\0"
        )
    for name in temp_dir.names():
        if name.endswith(".txt"):
            temp_dir.child(name).rename(
                temp_dir.child(name.removesuffix(".txt") + suffix)
            )
    temp_dir.rename(target_dir)
