"""Reader for ARC files, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.llm.archive_files import (
    read_block,
    read_binary_files,
    read_records,
    split_http_message,
)

FILE_HEADER_SCHEME = "filedesc:"

# Record header fields by ARC version.
_HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "place",
        "name",
        "length",
    ),
}
# Fields are space-delimited, but old crawlers left spaces in URLs and before content type parameters.
_FIELD_PATTERNS = {
    "url": r"[A-Za-z][A-Za-z0-9+.-]*+:.*",
    "date": r"[0-9]{14}",
    "content_type": r"[^ ]*+(?:(?<=;) [^ =]++=[^ ]*+)*+",
    "length": r"[0-9]{1,18}",
}
_HEADER_PATTERNS = {
    version: re.compile(
        " ".join(f"(?P<{name}>{_FIELD_PATTERNS.get(name, '[^ ]*+')})" for name in names)
    )
    for version, names in _HEADER_FIELDS.items()
}
_RECORD_SCHEMA = """arc_version int, url string, ip_address string, captured_at timestamp_ntz, content_type string,
    status string, checksum string, location string, http_headers binary, payload binary"""


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files (version 1 or 2) from `path`, returning one row per record.

    `offset` is the record's byte offset in the decompressed file. File headers are also returned as records, with
    a URL starting with `filedesc:`. Fields absent from the version or set to `-` are null. Empty files yield no rows.

    Corrupt input yields a row with an `error`, and parsing resumes at the next valid header line: `bad_header`
    for a line that does not match the file's version, `bad_length` for content that does not match its declared
    length, and `bad_compression` when the rest of a file cannot be decompressed.
    """
    return parse_arc(read_binary_files(spark, path))


def parse_arc(files_df: DataFrame, skipped: Column | None = None) -> DataFrame:
    """Parse `read_binary_files` output as in `read_arc`, excluding records at each file's `skipped` offsets."""
    return read_records(files_df, _parse_records, _RECORD_SCHEMA, skipped)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing = None, False
    while line := stream.readline():
        if not line.strip():
            continue
        content_offset = stream.tell()
        position = {"offset": content_offset - len(line)}
        # The file header determines the version. Files may be concatenated, so one can appear mid-stream.
        is_file_header = line.startswith(FILE_HEADER_SCHEME.encode())
        header = (
            (_parse_header(line, 2) or _parse_header(line, 1))
            if is_file_header or not version
            else _parse_header(line, version)
        )
        if not header:
            if not is_resyncing:
                yield {**position, "error": "bad_header"}
            is_resyncing = True
            continue

        block = read_block(stream, header["length"])
        # Writers differ on whether a file header's length includes the trailing newline.
        is_resyncing = len(block) < header["length"] or not (
            is_file_header or stream.read(1) in (b"\n", b"")
        )
        if is_resyncing:
            yield {**position, **header, "error": "bad_length"}
            stream.seek(content_offset)
        else:
            version = header["arc_version"]
            yield {
                **position,
                **header,
                **split_http_message(
                    block, header["url"].lower().startswith(("http:", "https:"))
                ),
            }


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line into fields, or return None if it is invalid for the given ARC version."""
    try:
        text = line.decode()
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    if not (fields := _HEADER_PATTERNS[version].fullmatch(text.rstrip("\r\n"))):
        return None
    try:
        captured_at = datetime.fromisoformat(
            f"{fields['date'][:8]}T{fields['date'][8:]}"
        )
    except ValueError:
        return None
    populated_fields = {
        name: value
        for name, value in fields.groupdict().items()
        if value not in ("-", "")
    }
    return {
        **populated_fields,
        "arc_version": version,
        "captured_at": captured_at,
        "length": int(fields["length"]),
    }
