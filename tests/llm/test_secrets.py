"""All keys, tokens and passwords here are synthetic test data, built from random bytes in the expected format."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import row_multiset, get_physical_plan
from touchline.llm import queries
from touchline.llm.credentials import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)

random_bytes = random.Random(1).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, line_end="\n"):
    return line_end.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ZERO = encode_der(2, b"\0")
OID = encode_der(6, bytes.fromhex("2a864886f70d010101"))
ALGORITHM_IDENTIFIER = encode_der(0x30, OID, encode_der(5))
RSA_PRIVATE_KEY = encode_der(
    0x30, ZERO, *(encode_der(2, random_bytes(64)) for _ in range(8))
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(140)))
PRIVATE_KEYS = {
    "rsa_private_key": RSA_PRIVATE_KEY,
    "dsa_private_key": encode_der(
        0x30, ZERO, *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, OID),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_private_key": encode_der(
        0x30, ZERO, ALGORITHM_IDENTIFIER, encode_der(4, RSA_PRIVATE_KEY)
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, OID, encode_der(0x30, encode_der(4, random_bytes(8)), ZERO)),
        encode_der(4, random_bytes(96)),
    ),
    "pkcs12_key_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(0x30, OID, encode_der(0xA0, encode_der(4, random_bytes(200)))),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(random_bytes(51), b"samesame" + random_bytes(128)),
    "pgp_private_key": b"\x95\x00\x69\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(99),
}


def found_in(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secret_spans(text)
        if kind not in PATTERN_KINDS
    ]


def reference_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_exact_key_span_in_every_encoding(kind):
    key = PRIVATE_KEYS[kind]
    pem_variants = [
        encode_pem("PRIVATE KEY", key, line_end)
        for line_end in ("\n", "\r\n", "\\n", " ")
    ]
    for encoded_key in [
        *pem_variants,
        b64(key),
        base64.urlsafe_b64encode(key).decode(),
        key.hex(),
        "0x" + key.hex().upper(),
    ]:
        assert found_in(f'é 😀 key="{encoded_key}" and so on') == [(kind, encoded_key)]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_ignores_truncated_key(kind):
    assert found_in(encode_pem("PRIVATE KEY", PRIVATE_KEYS[kind][:-9])) == []


def test_encrypted_pem_key_requires_complete_cipher_blocks():
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    complete_pem, truncated_pem = (
        encode_pem("RSA PRIVATE KEY", random_bytes(size)).replace("\n", headers, 1)
        for size in (320, 317)
    )
    assert found_in(f"{complete_pem}\n{truncated_pem}") == [
        ("encrypted_private_key", complete_pem)
    ]


def test_no_false_positives_on_secret_like_values():
    certificate = encode_der(
        0x30,
        encode_der(0x30, ZERO, ALGORITHM_IDENTIFIER, PUBLIC_KEY),
        ALGORITHM_IDENTIFIER,
        encode_der(3, random_bytes(128)),
    )
    wrong_inner_length = (
        RSA_PRIVATE_KEY[:8] + bytes([RSA_PRIVATE_KEY[8] + 1]) + RSA_PRIVATE_KEY[9:]
    )
    texts = [
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        encode_pem("CERTIFICATE", certificate),
        b64(wrong_inner_length),
    ]
    texts += [
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"type": "JWT"}, 32),
        b64(b"plain " * 30),
    ]
    assert not any(
        map(found_in, [*texts, *(b64(random_bytes(90)) for _ in range(20_000))])
    )


def test_detects_signed_tokens_and_encoded_secrets():
    signed_token = make_jwt({"alg": "ES256", "typ": "JWT"}, 64)
    encoded_pem = b64(encode_pem("RSA PRIVATE KEY", RSA_PRIVATE_KEY).encode())
    double_encoded = b64(b"password: not-a-real-password").encode().hex()
    assert found_in(
        f"Bearer {signed_token}. data: {encoded_pem}; {double_encoded}!"
    ) == [
        ("signed_token", signed_token),
        ("encoded_secret", encoded_pem),
        ("encoded_secret", double_encoded),
    ]


def test_detects_boundaries_of_line_wrapped_and_consecutive_keys():
    wrapped_key = "\n".join(
        textwrap.wrap(
            b64(
                encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(89)))
            ),
            64,
        )
    )
    assert found_in(f"{wrapped_key}\nnext words") == [("ec_private_key", wrapped_key)]
    assert (
        found_in(f"{b64(RSA_PRIVATE_KEY)}\n" * 3)
        == [("rsa_private_key", b64(RSA_PRIVATE_KEY))] * 3
    )


@pytest.mark.parametrize("encode", [b64, bytes.hex])
@pytest.mark.parametrize("separator", ["\n", " "])
def test_detects_key_among_non_secrets_of_same_length(encode, separator):
    key = encode(
        encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(41)))
    )
    non_secret = encode(random_bytes(48))
    text = separator.join([non_secret, key, non_secret, key, non_secret, "end"])
    assert found_in(text) == [("ec_private_key", key)] * 2


TEXT_FRAGMENTS = [
    "token",
    "ToKen",
    "to\u212aen",
    "API_KEY",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "A1B2C3D",
    "0123abcd",
    "é",
    "\\n",
]


@settings(max_examples=400, derandomize=True, database=None, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span for span in find_secret_spans(text) if span[0] in PATTERN_KINDS
    ] == reference_matches(text)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "eyJ",
        "token ",
        "token=",
        "-",
        b64(RSA_PRIVATE_KEY)[:64] + "\n",
        "-----BEGIN A",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secret_spans(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlapping_spans_and_updates_length(spark):
    docs_df = create_documents_df(
        spark,
        [
            f"é token = {'ab12' * 8} and\n{encode_pem('RSA PRIVATE KEY', RSA_PRIVATE_KEY)}\nend",
            "clean",
        ],
    )
    assert row_multiset(
        redact_secrets(docs_df, "<>").select("text", "n_chars")
    ) == row_multiset([("é <> and\n<>\nend", 15), ("clean", 5)])


def test_edge_case_and_empty_tables(odd_docs, odd_rows, no_docs):
    scanned_df = find_secrets(odd_docs)
    assert scanned_df.columns == odd_docs.columns
    assert row_multiset(scanned_df.select("doc_id", "secrets")) == row_multiset(
        (row["doc_id"], []) for row in odd_rows
    )
    assert row_multiset(redact_secrets(odd_docs)) == row_multiset(odd_docs)
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []


def test_scan_tolerates_invalid_utf8(spark):
    docs_df = spark.sql(f"SELECT 1 AS doc_id, string(X'FF20{b'a'.hex() * 16}') AS text")
    assert find_secrets(docs_df).select("secrets").first().secrets == [("hex", 2, 18)]


def test_filtered_scan_evaluates_udf_once_without_shuffle(odd_docs):
    plan = get_physical_plan(find_secrets(odd_docs).where("size(secrets) > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_secret_scan_report_matches_reference_regexes(spark, larger_export):
    expected = []
    for row in read_sample_rows(larger_export):
        spans = reference_matches(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert row_multiset(queries.secret_scan(spark, larger_export)) == row_multiset(
        expected
    )
