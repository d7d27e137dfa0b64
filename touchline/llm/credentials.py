"""Detect and redact credentials.

Three regexes match likely credentials: an assignment to a sensitive name, a cloud access key ID and a long
hexadecimal number. All other candidates are validated structurally. Base64 and hex strings are decoded, and
reported only if they parse as a private key or as text that itself contains a secret. A JWT is reported only
if its header parses and is consistent with its signature. Other high-entropy data, such as images, public
keys and certificates, is ignored.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from touchline.llm.key_formats import decode_base64, is_signed_jwt, match_private_key
from touchline.llm.spans import SPANS_TYPE, Span, sort_by_start, replace_spans
from touchline.llm.texts import apply_text_udf, update_text, sanitized_text

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_ID_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_NUMBER_PATTERN = re.compile(r"[0-9a-f]{16,}")

_ESCAPED_NEWLINE_PATTERN = re.compile(r"\\[rn]")
_PEM_BOUNDARY_PATTERN = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]+-----(\s*)")
_PEM_FOOTER_PREFIX_PATTERN = re.compile(r"\s*(?:=[A-Za-z0-9+/]{4}\s*)?")
_BASE64_FIRST_LINE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}")
_BASE64_NEXT_LINE_PATTERN = re.compile(r"\s++([A-Za-z0-9+/_-]+)")
_HEX_BYTES_PATTERN = re.compile(r"(0x)?((?:[0-9A-Fa-f]{2}){12,}+)")
_BASE64_PADDING_PATTERN = re.compile(r"={0,2}")
_ENCRYPTED_KEY_PATTERN = re.compile(
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----\s+Proc-Type: 4,ENCRYPTED\s+DEK-Info: [\w-]+,((?:[0-9A-F]{16}){1,2})\s"
    r"([A-Za-z0-9+/\s]++)=*\s*-----END \1-----"
)
_JWT_PATTERN = re.compile(
    r"(e[wy](?<![\w-]..)[\w-]{10,}+)(?=\.[\w-]*+\.([\w-]+))", re.ASCII
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column of credential spans, sorted by start offset and then in `PATTERN_KINDS` order.

    Null and empty texts have no spans. Spans of different kinds may overlap. Runs in a single pass with no
    shuffle, in time linear in the text length.
    """

    def scan_secrets(texts: list[str]) -> list[list[Span]]:
        return [find_secret_spans(text) for text in texts]

    return docs.withColumn(
        "secrets", apply_text_udf(scan_secrets, SPANS_TYPE, sanitized_text())
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace every credential with `placeholder`. No rows are dropped, and rows without credentials are unchanged."""

    def redact(texts: list[str]) -> list[str | None]:
        return [
            replace_spans(text, find_secret_spans(text), lambda kind: placeholder)
            for text in texts
        ]

    return update_text(docs, apply_text_udf(redact, "string", sanitized_text()))


def find_secret_spans(text: str) -> list[Span]:
    # Keys inside string literals contain escaped newlines. Replacing each with two spaces preserves offsets.
    unescaped = _ESCAPED_NEWLINE_PATTERN.sub("  ", text)
    validated = [
        *_find_jwt_spans(unescaped),
        *_find_encrypted_key_spans(unescaped),
        *_find_encoded_spans(unescaped),
    ]
    return sort_by_start([*_find_pattern_spans(text), *validated])


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span()
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_ID_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in _HEX_NUMBER_PATTERN.finditer(text))


def _find_jwt_spans(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(header=match[1], signature=match[2]):
            yield "signed_token", match.start(), match.end(2)


def _find_encrypted_key_spans(text: str) -> Iterator[Span]:
    """Yield spans of encrypted PEM keys (RFC 1421). Only the length can be validated: a multiple of the IV size."""
    for match in _ENCRYPTED_KEY_PATTERN.finditer(text):
        size = len(decode_base64("".join(match[3].split())))
        if size and size % (len(match[2]) // 2) == 0:
            yield "encrypted_private_key", *match.span()


def _find_encoded_spans(text: str) -> Iterator[Span]:
    """Yield spans of validated base64 or hex secrets, including any PEM BEGIN and END lines."""
    boundaries = list(_PEM_BOUNDARY_PATTERN.finditer(text))
    header_starts = {
        match.end(): match.start() for match in boundaries if match[1] == "BEGIN"
    }
    footer_ends = {
        match.start(): match.start(2) for match in boundaries if match[1] == "END"
    }
    # Mask the PEM boundaries, since dashes are also valid in URL-safe base64.
    text = _PEM_BOUNDARY_PATTERN.sub(lambda match: "#" * len(match[0]), text)

    pos = next_block_start = 0
    while first_line := _BASE64_FIRST_LINE_PATTERN.search(text, pos):
        pos = first_line.end()
        secret = _validate_encoded_secret(text, [first_line.span()], wrapped=False)
        if not secret and first_line.start() >= next_block_start:
            line_spans = _find_wrapped_lines(text, first_line)
            secret = _validate_encoded_secret(text, line_spans, wrapped=True)
            # A non-secret block may be a list, so each line is still checked. Its last line may start a new block.
            next_block_start = pos if secret else line_spans[-1][0]
        if secret:
            kind, pos = secret
            footer_start = _PEM_FOOTER_PREFIX_PATTERN.match(text, pos).end()
            yield kind, header_starts.get(
                first_line.start(), first_line.start()
            ), footer_ends.get(footer_start, pos)


def _find_wrapped_lines(text: str, first_line: re.Match) -> list[tuple[int, int]]:
    """Return the line spans of a wrapped block. All lines have the same width, except the last may be shorter."""
    line_spans = [first_line.span()]
    width = len(first_line[0])
    while (line := _BASE64_NEXT_LINE_PATTERN.match(text, line_spans[-1][1])) and len(
        line[1]
    ) <= width:
        line_spans.append(line.span(1))
        if len(line[1]) < width:
            break
    return line_spans


def _validate_encoded_secret(
    text: str, line_spans: list[tuple[int, int]], wrapped: bool
) -> tuple[str, int] | None:
    """Decode the given lines and, if they start with a secret, return its kind and end offset in `text`.

    Keys declare their own length. Encoded text does not, so it is only checked in a complete `wrapped` block.
    """
    encoded = "".join(text[start:end] for start, end in line_spans)
    if hex_match := _HEX_BYTES_PATTERN.match(encoded):
        data = bytes.fromhex(hex_match[2])
        prefix_length = hex_match.start(2)
        bits_per_char = 4
    else:
        data = decode_base64(encoded)
        prefix_length = 0
        bits_per_char = 6

    secret = match_private_key(data) or (wrapped and _find_nested_secret(data))
    if not secret:
        return None
    kind, size = secret
    remaining_chars = prefix_length + -(-8 * size // bits_per_char)
    for start, end in line_spans:
        if remaining_chars <= end - start:
            break
        remaining_chars -= end - start
    return kind, _BASE64_PADDING_PATTERN.match(text, start + remaining_chars).end()


def _find_nested_secret(data: bytes) -> tuple[str, int] | None:
    """Scan the printable prefix of `data` for secrets. Each decode shrinks the input, so the recursion terminates."""
    decoded_text = re.match(rb"[\t\n\r -~]*", data)[0].decode()
    if any(kind != "hex" for kind, _, _ in find_secret_spans(decoded_text)):
        return "encoded_secret", len(decoded_text)
    return None
