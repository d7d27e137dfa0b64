"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, get_physical_plan
from touchline.llm import arc_conversion
from touchline.llm.arc import read_arc
from touchline.llm.arc_conversion import convert_arc
from touchline.llm.warc import HEADERS, read_warc, write_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://example.org/inner 192.0.2.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    url, content, version=1, date="19961104142103", kind="text/html", length=None
):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    header = f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(content) if length is None else length}\n"
    return header.encode("latin-1") + content + b"\n"


def with_arc_header(version, *records):
    version_block = f"{version} 0 Example\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return [
        make_arc_record(
            "filedesc://old.arc", version_block, version, kind="text/plain"
        ),
        *records,
    ]


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def reference_parse_warc(warc_dir):
    """Parse WARC files independently of the library, asserting one gzip member per record."""
    for file in warc_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, content = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and content[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            yield fields, content[:-4]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc"


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, source, tmp_path):
    v1_records = with_arc_header(
        1,
        make_arc_record(
            "http://example.org/a café", HTTP_HEADERS + ADVERSARIAL_PAYLOAD
        ),
        make_arc_record("dns:example.org", b"A", kind="text/dns"),
    )
    v2_records = with_arc_header(
        2,
        make_arc_record(
            "https://example.org/b", b"HTTP/1.0 404 Gone\n\nbye", 2, "20240310023000"
        ),
    )
    (source / "one.arc").write_bytes(b"".join(v1_records))
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    assert convert_arc(spark, str(source), str(tmp_path / "warc")).isEmpty()

    warc_records = list(reference_parse_warc(tmp_path / "warc"))
    assert all(
        fields["WARC-Block-Digest"] == sha1_digest(content)
        for fields, content in warc_records
    )
    headers = ("WARC-Type", "WARC-Target-URI", "WARC-Date", "Content-Type")
    assert row_multiset(
        map(fields.get, headers) for fields, _ in warc_records
    ) == row_multiset(
        [
            *[("warcinfo", None, "1996-11-04T14:21:03Z", "text/plain")] * 2,
            (
                "response",
                "http://example.org/a%20café",
                "1996-11-04T14:21:03Z",
                "application/http; msgtype=response",
            ),
            (
                "response",
                "https://example.org/b",
                "2024-03-10T02:30:00Z",
                "application/http; msgtype=response",
            ),
            ("resource", "dns:example.org", "1996-11-04T14:21:03Z", "text/dns"),
        ]
    )
    [page_fields] = [
        fields
        for fields, content in warc_records
        if content == HTTP_HEADERS + ADVERSARIAL_PAYLOAD
    ]
    assert (
        page_fields["WARC-Payload-Digest"] == sha1_digest(ADVERSARIAL_PAYLOAD)
        and page_fields["WARC-IP-Address"] == "192.0.2.1"
    )
    assert (
        page_fields["WARC-Record-ID"]
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{source}/one.arc#{len(v1_records[0])}').urn}>"
    )
    payloads_df = (
        read_warc(spark, str(tmp_path / "warc"))
        .where("record_type != 'warcinfo'")
        .select("payload", "error")
    )
    assert row_multiset(payloads_df) == row_multiset(
        [(ADVERSARIAL_PAYLOAD, None), (b"bye", None), (b"A", None)]
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_content_type_with_parameters(spark, source, version):
    content_types = [
        "text/html; charset=utf-8",
        "multipart/mixed; boundary=x; charset=ascii",
        "text/plain;",
        "no-type",
    ]
    arc_records = (
        make_arc_record(
            "http://example.org/a; b=c", b"body", version, kind=content_type
        )
        for content_type in content_types
    )
    (source / "one.arc").write_bytes(b"".join(with_arc_header(version, *arc_records)))
    actual_df = (
        read_arc(spark, str(source))
        .where("offset > 0")
        .select("url", "content_type", "payload", "error")
    )
    assert row_multiset(actual_df) == row_multiset(
        ("http://example.org/a; b=c", content_type, b"body", None)
        for content_type in content_types
    )


@pytest.mark.parametrize("least_bytes, revisits", [(0, "acdf"), (1, "acd")])
def test_duplicate_payloads_become_revisits_of_earliest_record(
    spark, source, tmp_path, least_bytes, revisits
):
    pages = [
        ("a", b"same", 2003),
        ("b", b"same", 2001),
        ("c", b"same", 2001),
        ("d", b"same", 2002),
    ]
    pages += [("e", b"", 2001), ("f", b"", 2002), ("g", b"other", 2001)]
    arc_records = (
        make_arc_record(
            f"http://{name}", HTTP_HEADERS + payload, date=f"{year}0101000000"
        )
        for name, payload, year in pages
    )
    (source / "one.arc").write_bytes(b"".join(with_arc_header(1, *arc_records)))
    convert_arc(spark, str(source), str(tmp_path / "warc"), least_bytes)

    records = {
        row.url[-1]: row
        for row in read_warc(spark, str(tmp_path / "warc")).collect()
        if row.url
    }
    assert {name: row.record_type for name, row in records.items()} == {
        name: "revisit" if name in revisits else "response" for name in "abcdefg"
    }
    for name in revisits:
        row, original = records[name], records["e" if name == "f" else "b"]
        assert (row.refers_to, row.refers_to_url, row.refers_to_date) == (
            original.record_id,
            original.url,
            original.date,
        )
        assert (row.http_headers, row.payload, row.payload_digest) == (
            HTTP_HEADERS,
            b"",
            sha1_digest(original.payload),
        )


def test_revisits_over_broadcast_limit_are_written_in_batches_with_file_pruning(
    spark, source, tmp_path, monkeypatch
):
    for file_index, name in enumerate(["a", "b c", "b%20c", "é", "m", "z"]):
        payloads = [b"only in %d" % file_index, *[b"same"] * (3 * (name not in "amz"))]
        arc_records = (
            make_arc_record(f"http://{file_index}/{i}", HTTP_HEADERS + payload)
            for i, payload in enumerate(payloads)
        )
        (source / f"{name}.arc").write_bytes(b"".join(with_arc_header(1, *arc_records)))
    convert_arc(spark, str(source), str(tmp_path / "at_once"))

    scanned_file_counts = []

    def inspect_plan(batch_df):
        if "binaryFile" in get_physical_plan(batch_df):
            assert "Exchange hashpartitioning" not in get_physical_plan(batch_df)
            scan = batch_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
            scanned_file_counts.append(scan.selectedPartitions().totalNumberOfFiles())
        return batch_df

    monkeypatch.setattr(
        arc_conversion,
        "write_warc",
        lambda batches, path: write_warc(map(inspect_plan, batches), path),
    )
    convert_arc(spark, str(source), str(tmp_path / "in_parts"), broadcast_bytes=1)
    assert len(scanned_file_counts) == 3 and sum(scanned_file_counts) == 6

    unbatched_df, batched_df = (
        read_warc(spark, str(tmp_path / name)) for name in ("at_once", "in_parts")
    )
    assert row_multiset(batched_df.drop("file", "offset")) == row_multiset(
        unbatched_df.drop("file", "offset")
    )
    assert row_multiset(batched_df.groupBy("record_type").count()) == row_multiset(
        [("warcinfo", 6), ("response", 7), ("revisit", 8)]
    )


def test_reports_corrupt_records_and_converts_valid_ones(spark, source, tmp_path):
    corrupt_archive = with_arc_header(
        1,
        make_arc_record("http://short", HTTP_HEADERS + b"more than declared", length=5),
        make_arc_record("http://one", HTTP_HEADERS + b"1"),
        make_arc_record("http://no-such-day", HTTP_HEADERS, date="19990230000000"),
        make_arc_record("http://two", HTTP_HEADERS + b"2"),
        make_arc_record("http://other-version", HTTP_HEADERS, version=2),
        make_arc_record("http://endless", HTTP_HEADERS, length=10**17),
        *with_arc_header(
            2, make_arc_record("http://three", HTTP_HEADERS + b"3", version=2)
        ),
    )
    (source / "damaged.arc.gz").write_bytes(gzip.compress(b"".join(corrupt_archive)))
    archive_to_truncate = with_arc_header(
        1,
        make_arc_record("http://four", HTTP_HEADERS + b"4"),
        make_arc_record("http://lost", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
    )
    (source / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, archive_to_truncate))[:-40]
    )

    errors_df = convert_arc(spark, str(source), str(tmp_path / "warc")).select(
        "url", "error"
    )
    length_errors = [("http://short", "bad_length"), ("http://endless", "bad_length")]
    assert row_multiset(errors_df) == row_multiset(
        [
            *length_errors,
            (None, "bad_header"),
            (None, "bad_header"),
            (None, "bad_compression"),
        ]
    )
    responses_df = read_warc(spark, str(tmp_path / "warc")).where(
        "record_type = 'response'"
    )
    assert row_multiset(responses_df.select("payload")) == row_multiset(
        [(b"1",), (b"2",), (b"3",), (b"4",)]
    )


def test_reads_arc_v2_fields(spark, source):
    (source / "two.arc").write_bytes(
        b"".join(with_arc_header(2, make_arc_record("http://a", HTTP_HEADERS, 2)))
    )
    row = read_arc(spark, str(source)).where("url = 'http://a'").first()
    assert (row.arc_version, row.status, row.checksum[:4], row.location) == (
        2,
        "200",
        "fac0",
        None,
    )


def test_recovers_from_corrupt_records_in_third_party_warc(spark, source):
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a:\r\n b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (source / "foreign.warc").write_bytes(
        b"junk\nmore junk\n" + valid_record.replace(b": 2", b": 1") + valid_record
    )
    assert row_multiset(
        read_warc(spark, str(source)).select("url", "payload", "error")
    ) == row_multiset(
        [
            (None, None, "bad_header"),
            ("a: b", None, "bad_length"),
            ("a: b", b"hi", None),
        ]
    )


def test_null_duplicate_and_large_records_round_trip(spark, tmp_path):
    records_df = with_conflicting_columns(spark.range(3)).withColumns(
        dict.fromkeys(HEADERS, F.lit(None).cast("string"))
    )
    content_columns = {
        "http_headers": F.lit(None).cast("binary"),
        "payload": F.expr("binary(if(id = 0, space(17e6), NULL))"),
    }
    records_df = records_df.withColumns(content_columns).withColumn(
        "url", F.lit("a:\r\nWARC-Type: forged")
    )
    write_warc(records_df, str(tmp_path / "warc"))
    actual_df = read_warc(spark, str(tmp_path / "warc")).select(
        "record_type", F.length("payload"), "error"
    )
    assert row_multiset(actual_df) == row_multiset(
        [(None, 17_000_000, None), (None, 0, None), (None, 0, None)]
    )
    with pytest.raises(FileExistsError):
        write_warc(records_df, str(tmp_path / "warc"))


def test_empty_archives(spark, source, tmp_path):
    (source / "empty.arc").touch()
    assert convert_arc(spark, str(source), str(tmp_path / "warc")).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
