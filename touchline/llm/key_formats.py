"""Structural validation of private keys and signed tokens, to distinguish them from other encoded data."""

import base64
import json
import re

# One-letter symbols for the relevant DER tags: integer, octet string, object identifier.
_DER_TAG_SYMBOLS = {0x02: "I", 0x04: "S", 0x06: "O"}
_DER_SEQUENCE, _DER_CONSTRUCTED = 0x30, 0x20

# Structure patterns for the key encodings of RFC 8017, OpenSSL's DSA, RFC 5915, RFC 5958 (two) and RFC 7292.
# Parentheses denote sequences and brackets denote tagged fields. Public keys and certificates do not match.
_DER_KEY_PATTERNS = {
    "rsa_private_key": re.compile(r"\(I{9}(\(.*\))?\)"),
    "dsa_private_key": re.compile(r"\(I{6}\)"),
    "ec_private_key": re.compile(r"\(IS(\[.*\])?\)"),
    "pkcs8_private_key": re.compile(r"\(I\(O.*\)S(\[.*\])?\??\)"),
    "encrypted_private_key": re.compile(r"\(\(O\(.*\)\)S\)"),
    "pkcs12_key_store": re.compile(r"\(I\(O\[S\]\)(\(.*\))?\)"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Tag bytes of an OpenPGP secret-key packet (RFC 9580), and the public-key algorithm ids.
_PGP_LEGACY_TAGS = (0x94, 0x95, 0x96)
_PGP_TAG = 0xC5
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# Valid signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
    ),
}


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that cannot form a byte."""
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4))


def match_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and byte length of the private key at the start of `data`, or None if there is none."""
    for matcher in (_match_der_key, _match_openssh_key, _match_pgp_key):
        try:
            if key_match := matcher(data):
                return key_match
        except (IndexError, ValueError, RecursionError):
            continue
    return None


def is_signed_jwt(header: str, signature: str) -> bool:
    """Return whether the JWT header declares a known signing algorithm and the signature size is valid for it."""
    try:
        return (
            len(decode_base64(signature))
            in _SIGNATURE_SIZES[json.loads(decode_base64(header))["alg"]]
        )
    except (KeyError, TypeError, ValueError, RecursionError):
        return False


def _parse_length_prefixed_field(
    data: bytes, offset: int, prefix_size: int, limit: int
) -> tuple[int, int]:
    """Read a big-endian length of `prefix_size` bytes at `offset` and return the payload's start and end."""
    start = offset + prefix_size
    end = start + int.from_bytes(data[offset:start])
    if end > limit:
        raise ValueError("a length runs past its container")
    return start, end


def _parse_der_structure(data: bytes, offset: int, limit: int) -> tuple[str, int]:
    """Return the structure string and end of the DER element at `offset`. Nested lengths must add up exactly."""
    tag, length_byte = data[offset], data[offset + 1]
    offset, end = (
        _parse_length_prefixed_field(data, offset + 2, length_byte - 0x80, limit)
        if length_byte > 0x80
        else _parse_length_prefixed_field(data, offset + 1, 1, limit)
    )
    if not tag & _DER_CONSTRUCTED:
        return _DER_TAG_SYMBOLS.get(tag, "?"), end
    children = ""
    while offset < end:
        child, offset = _parse_der_structure(data, offset, end)
        children += child
    return f"({children})" if tag == _DER_SEQUENCE else f"[{children}]", end


def _match_der_key(data: bytes) -> tuple[str, int] | None:
    if data[0] != _DER_SEQUENCE:
        return None
    structure, end = _parse_der_structure(data, 0, len(data))
    return next(
        (
            (kind, end)
            for kind, pattern in _DER_KEY_PATTERNS.items()
            if pattern.fullmatch(structure)
        ),
        None,
    )


def _match_openssh_key(data: bytes) -> tuple[str, int] | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    cipher_start, offset = _parse_length_prefixed_field(
        data, len(_OPENSSH_MAGIC), 4, len(data)
    )
    is_unencrypted = data[cipher_start:offset] == b"none"
    for _ in ("key derivation", "its options"):
        offset = _parse_length_prefixed_field(data, offset, 4, len(data))[1]
    num_public_keys = int.from_bytes(data[offset : offset + 4])
    offset = offset + 4
    for _ in range(num_public_keys + 1):
        private_start, offset = _parse_length_prefixed_field(data, offset, 4, len(data))
    # The private section is padded to whole cipher blocks, and its plaintext starts with two equal check integers.
    checkints_match = (
        data[private_start : private_start + 4]
        == data[private_start + 4 : private_start + 8]
    )
    is_valid = (
        offset > private_start
        and (offset - private_start) % 8 == 0
        and (checkints_match or not is_unencrypted)
    )
    return ("openssh_private_key", offset) if is_valid else None


def _match_pgp_key(data: bytes) -> tuple[str, int] | None:
    if data[0] in _PGP_LEGACY_TAGS:
        start, end = _parse_length_prefixed_field(
            data, 1, 1 << (data[0] & 3), len(data)
        )
    elif data[0] != _PGP_TAG:
        return None
    elif 192 <= data[1] < 224:
        start = 3
        end = 3 + ((data[1] - 192) << 8) + data[2] + 192
    else:
        start, end = (
            _parse_length_prefixed_field(data, 2, 4, len(data))
            if data[1] == 255
            else _parse_length_prefixed_field(data, 1, 1, len(data))
        )
    # The packet body starts with a version, creation time and algorithm. Any following packet has its top bit set.
    is_valid = (
        data[start] in (4, 5, 6)
        and data[start + 5] in _PGP_ALGORITHMS
        and end - start > 32
    )
    has_valid_boundary = end == len(data) or data[end] >= 0x80
    # Secret subkeys follow in later packets, so the match covers the whole block.
    return ("pgp_private_key", len(data)) if is_valid and has_valid_boundary else None
