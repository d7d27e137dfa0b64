"""Reader and writer for WARC 1.1 files (ISO 28500).

Each record is a row with the header columns listed in `HEADERS`, and its content in `http_headers` and `payload`.
"""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.archive_files import (
    read_block,
    read_binary_files,
    read_records,
    split_http_message,
    write_records,
)

# Maps record columns (all strings) to their WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

_END_OF_RECORD = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(content: Column | str) -> Column:
    """Return the SHA-1 digest of `content` in WARC format: `sha1:` followed by 32 base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.concat(
        F.lit("sha1:"),
        F.translate(F.array_join(base32_chunks, ""), _CONV_DIGITS, _BASE32_DIGITS),
    )


def content_block() -> Column:
    """Return the record's content block: the HTTP headers followed by the payload."""
    return F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_headers", "payload"))
    )


def write_warc(
    records: DataFrame | Iterable[DataFrame], path: str, gzip_level: int = 1
) -> None:
    """Write one or more DataFrames of records as `.warc.gz` files to the new directory `path`, without a shuffle.

    Null headers are omitted, null content is written as empty, and line breaks in header values are replaced
    with spaces. Other columns are ignored.
    """
    header_lines = [
        F.concat(F.lit(f"{name}: "), F.translate(column, "\r\n", "  "))
        for column, name in HEADERS.items()
    ]
    length_header = F.format_string("Content-Length: %d", F.length(content_block()))
    warc_header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, length_header, F.lit("\r\n")
    ).cast("binary")
    write_records(
        records,
        F.concat(warc_header, content_block(), F.lit(_END_OF_RECORD)),
        path,
        ".warc.gz",
        gzip_level,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the uncompressed or gzipped WARC files at `path`, with their `file` and `offset`.

    Corrupt data produces a row with `error` set to `bad_header`, `bad_length` or `bad_compression`, and parsing
    resumes at the next recognizable record.
    """
    columns = [
        *(f"{column} string" for column in HEADERS),
        "http_headers binary",
        "payload binary",
    ]
    return read_records(
        read_binary_files(spark, path), _parse_records, ", ".join(columns)
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        location = {"offset": stream.tell() - len(line)}
        if not _VERSION_LINE_PATTERN.fullmatch(line):
            if line.strip() and not is_resyncing:
                yield {**location, "error": "bad_header"}
                is_resyncing = True
            continue

        fields = _parse_header_fields(stream)
        record = {
            **location,
            **{column: fields.get(name.lower()) for column, name in HEADERS.items()},
        }
        content_start = stream.tell()
        content_length = fields.get("content-length", "")
        content = (
            read_block(stream, int(content_length))
            if re.fullmatch("[0-9]{1,18}", content_length)
            else None
        )
        is_resyncing = (
            content is None or stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD
        )
        if is_resyncing:
            yield {**record, "error": "bad_length"}
            stream.seek(content_start)
        else:
            yield {
                **record,
                **split_http_message(
                    content,
                    fields.get("content-type", "").startswith("application/http"),
                ),
            }


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {"": ""}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
