"""Convert legacy ARC files to WARC.

ARC has no record IDs, record types or digests, and uses its own timestamp format. These fields are derived
deterministically from the ARC data, so converting the same files again produces the same records.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arc import FILE_HEADER_SCHEME, parse_arc
from touchline.llm.archive_files import read_binary_files
from touchline.llm.warc import content_block, digest, write_warc
from touchline.operators.joins import skew_join
from touchline.operators.ordered import build_ordered_groups, total
from touchline.session import materialise, staging

# Revisit offsets are broadcast in batches of this size, about eight million offsets each.
BROADCAST_BYTES = 64 * 1024**2

_BYTES_PER_OFFSET, _BYTES_PER_ROW = 8, 64
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_UNKNOWN_TYPE = "application/octet-stream"
_UNKNOWN_ADDRESSES = ("0", "0.0.0.0")


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 0,
    precedence: Sequence[Column | str] = ("date",),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Convert every valid ARC record to WARC and write the result to the new directory `warc_path`.

    Responses with identical payloads of at least `min_revisit_bytes` (including empty payloads) are
    deduplicated. The first by `precedence` keeps its payload, with nulls sorted first and ties broken by file
    and offset. The rest become revisit records that keep their HTTP headers and refer to the original.

    The first pass finds duplicates from digests alone. The second writes the output, batching files so that
    each batch has about `broadcast_bytes` of revisit offsets. Each file is therefore read twice and payloads
    are never shuffled. An input with no records produces a directory with no records.

    Returns the `file`, `offset`, `url` and `error` of the corrupt records that could not be converted.
    """
    files = read_binary_files(spark, arc_path)
    records = to_warc_records(parse_arc(files))
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    sort_keys = (F.col(key) if isinstance(key, str) else key for key in precedence)
    rank = F.struct(
        *(key.alias(f"key_{i}") for i, key in enumerate(sort_keys)), "file", "offset"
    )
    # Compare payloads by SHA-256, since SHA-1 collisions exist on the web.
    content_key = F.when(is_dedup_candidate, F.unhex(F.sha2("payload", 256)))

    with staging(spark) as stage:
        index = stage(
            records.withColumns({"content_key": content_key, "rank": rank}).drop(
                "payload"
            )
        )
        revisits = stage(
            _build_revisit_records(index.where(F.isnotnull("content_key")))
        )
        batches = chain(
            _iter_non_revisit_batches(files, revisits, broadcast_bytes, stage),
            [revisits],
        )
        write_warc(
            (
                batch.withColumn("block_digest", digest(content_block()))
                for batch in batches
            ),
            warc_path,
        )
        return materialise(
            index.where(F.isnotnull("error")).select("file", "offset", "url", "error")
        )


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Derive the WARC record ID, date, record type, content type and payload digest for each `read_arc` row.

    File headers become `warcinfo` records and fetches with HTTP headers become `response` records. Anything
    else, such as a DNS lookup or an FTP download, becomes a `resource`.
    """
    is_fetch = ~F.col("url").startswith(FILE_HEADER_SCHEME)
    is_http = F.length("http_headers") > 0
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    return arc_records.select(
        F.when(is_http, "response")
        .when(is_fetch, "resource")
        .otherwise("warcinfo")
        .alias("record_type"),
        _record_id(F.concat_ws("#", "file", "offset")).alias("record_id"),
        F.concat(
            F.translate(F.col("captured_at").cast("string"), " ", "T"), F.lit("Z")
        ).alias("date"),
        F.when(is_fetch, F.replace("url", F.lit(" "), F.lit("%20"))).alias("url"),
        F.when(
            is_fetch & ~F.col("ip_address").isin(*_UNKNOWN_ADDRESSES),
            F.col("ip_address"),
        ).alias("ip_address"),
        F.when(is_fetch, digest("payload")).alias("payload_digest"),
        F.coalesce(
            F.when(is_http, _HTTP_RESPONSE), declared_type, F.lit(_UNKNOWN_TYPE)
        ).alias("content_type"),
        *("http_headers", "payload", "file", "offset", "error"),
    )


def _record_id(name: Column) -> Column:
    """Return the name-based UUIDv5 (RFC 9562) of a URL, formatted as a record ID."""
    sha1_hex = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(sha1_hex.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    head_spans = [(1, 8), (9, 4), (14, 3)]
    tail_spans = [(18, 3), (21, 12)]
    parts = [
        *(sha1_hex.substr(*s) for s in head_spans),
        variant,
        *(sha1_hex.substr(*s) for s in tail_spans),
    ]
    return F.format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts)


def _build_revisit_records(responses: DataFrame) -> DataFrame:
    """Build a revisit record for each response that duplicates the payload of an earlier-ranked response."""
    original = F.min(F.struct("rank", "record_id", "url", "date")).alias("first")
    duplicate_groups = (
        responses.groupBy("content_key")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = skew_join(responses, duplicate_groups, ["content_key"]).where(
        "record_id != first.record_id"
    )
    return duplicates.select(
        F.lit("revisit").alias("record_type"),
        F.lit(_IDENTICAL_PAYLOAD).alias("profile"),
        F.col("first.record_id").alias("refers_to"),
        F.col("first.url").alias("refers_to_url"),
        F.col("first.date").alias("refers_to_date"),
        F.lit(b"").alias("payload"),
        *(
            "record_id",
            "date",
            "url",
            "ip_address",
            "payload_digest",
            "content_type",
            "http_headers",
            "file",
            "offset",
        ),
    )


def _iter_non_revisit_batches(
    files: DataFrame, revisits: DataFrame, target_bytes: int, stage: Callable
) -> Iterator[DataFrame]:
    """Yield the valid non-revisit records in batches, one per range of file names.

    A batch's revisit offsets may exceed `target_bytes`, but by less than one file's worth of offsets.
    """
    offsets = stage(
        revisits.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    )
    size = (
        _BYTES_PER_ROW
        + F.octet_length("file")
        + _BYTES_PER_OFFSET * F.size("offsets").cast("bigint")
    )
    running_totals = build_ordered_groups(
        offsets.select("file", size.alias("size")), [], ["file"]
    ).running(end=total(F.col("size")))
    ranges = (
        running_totals.rows()
        .groupBy(F.ceil(F.col("end") / target_bytes))
        .agg(F.min("file").alias("first"))
    )
    boundaries = sorted(row.first for row in ranges.collect())[1:]
    null_revisit_cols = dict.fromkeys(
        ("profile", "refers_to", "refers_to_url", "refers_to_date"), F.lit(None)
    )
    for start, end in pairwise(["", *boundaries, None]):
        in_range = (F.col("file") >= start) & (end is None or F.col("file") < end)
        files_with_offsets = files.where(in_range).join(
            F.broadcast(offsets.where(in_range)), "file", "left"
        )
        records = to_warc_records(
            parse_arc(files_with_offsets, skipped=F.col("offsets"))
        )
        yield records.where(F.isnull("error")).withColumns(null_revisit_cols)
