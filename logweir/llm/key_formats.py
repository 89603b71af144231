"""Detection of private keys and signed or encrypted tokens in decoded bytes.

Supports the formats in RFC 8017 (RSA), 5915 (EC), 5958 (PKCS #8), 7292 (PKCS #12), 9580
(OpenPGP), 7515 (JWS) and 7516 (JWE), as well as OpenSSH key files. Public keys and certificates
are not secrets and are not reported.
"""

import json
import re
from contextlib import suppress

Bytes = bytes | memoryview

# DER tags, the bit that marks constructed types, and a nesting limit that covers real keys.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 12

# A DER structure string uses i for an integer (or its value if 0-9), o for an octet string, d for
# an object identifier, parentheses for a sequence, and ? for anything else.
_DER_STRUCTURE_PATTERNS = {
    "rsa_key": re.compile(r"\([01][i\d]{8}(\(.*\))?\)"),
    "dsa_key": re.compile(r"\(0[i\d]{5}\)"),
    "ec_key": re.compile(r"\(1o\?{0,2}\)"),
    "pkcs8_key": re.compile(r"\([01]\(d.*\)o\?{0,2}\)"),
    "encrypted_key": re.compile(r"\(\(d\(.+\)\)o\)"),
    "pkcs12_store": re.compile(r"\(3\(d\?\)(\(.*\))?\)"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet tag, tags of packets that may follow it, key versions and algorithm IDs.
_PGP_SECRET_KEY_TAG = 5
_PGP_TRAILING_PACKET_TAGS = {2, 7, 12, 13, 14, 17}
_PGP_VERSIONS = {4, 5, 6}
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# Valid signature sizes in bytes for each JWS algorithm.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
} | {
    f"{padding}S{bits}": range(64, 1025) for padding in "RP" for bits in (256, 384, 512)
}


def detect_private_key(data: Bytes) -> tuple[str, int] | None:
    """Return the kind and byte length of the private key at the start of `data`, or None."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return _parse_openssh_key(data)
        return _parse_der_key(data) if data[0] == _SEQUENCE else _parse_pgp_key(data)
    except (IndexError, ValueError):
        return None


def detect_token_kind(parts: list[bytes]) -> str | None:
    """Classify decoded JWS or JWE parts; return None unless the header matches the other parts."""
    try:
        header = json.loads(parts[0])
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if len(parts) == 3 and len(parts[2]) in _SIGNATURE_BYTES.get(header["alg"], ()):
        return "signed_token"
    if len(parts) == 5 and "enc" in header and all(parts[2:]):
        return "encrypted_token"
    return None


def _parse_der_key(data: Bytes) -> tuple[str, int] | None:
    structure, end = _parse_der_structure(data, 0, len(data), 0)
    kinds = (
        kind
        for kind, pattern in _DER_STRUCTURE_PATTERNS.items()
        if pattern.fullmatch(structure)
    )
    return next(((kind, end) for kind in kinds), None)


def _parse_der_structure(
    data: Bytes, offset: int, limit: int, depth: int
) -> tuple[str, int]:
    """Return a DER element's structure string and end offset, validating nested lengths."""
    tag = data[offset]
    length = data[offset + 1]
    start = offset + 2
    if length > 0x7F:
        start += length - 0x80
        length = int.from_bytes(data[offset + 2 : start])
    end = start + length
    if end > limit or depth > _MAX_DER_DEPTH:
        raise ValueError("An element reaches beyond the one that holds it.")
    if tag & _DER_CONSTRUCTED_BIT:
        children = []
        while start < end:
            child, start = _parse_der_structure(data, start, end, depth + 1)
            children.append(child)
        return f"({''.join(children)})" if tag == _SEQUENCE else "?", end
    if tag == _INTEGER and length == 1 and data[start] < 10:
        return str(data[start]), end
    return {_INTEGER: "i", _OCTETS: "o", _OBJECT_ID: "d"}.get(tag, "?"), end


def _parse_openssh_key(data: Bytes) -> tuple[str, int]:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A string reaches beyond the key.")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private key section.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return "openssh_key", skip_strings(
        offset + 4, int.from_bytes(data[offset : offset + 4]) + 1
    )


def _parse_pgp_key(data: Bytes) -> tuple[str, int] | None:
    tag, start, end = _parse_pgp_packet(data, 0)
    version, algorithm = data[start], data[start + 5]
    if (
        tag != _PGP_SECRET_KEY_TAG
        or version not in _PGP_VERSIONS
        or algorithm not in _PGP_ALGORITHMS
    ):
        return None
    num_packets = 1
    with suppress(IndexError, ValueError):
        while (packet := _parse_pgp_packet(data, end))[
            0
        ] in _PGP_TRAILING_PACKET_TAGS and packet[2] <= len(data):
            num_packets, end = num_packets + 1, packet[2]
    # To avoid false positives, accept a single packet only if it spans the input exactly.
    return ("pgp_key", end) if num_packets > 1 or end == len(data) else None


def _parse_pgp_packet(data: Bytes, offset: int) -> tuple[int, int, int]:
    """Return a packet's tag and the start and end offsets of its body."""
    header_byte = data[offset]
    length = data[offset + 1]
    if header_byte < 0x80:
        raise ValueError("No packet starts here.")
    if header_byte < 0xC0:
        start = offset + 1 + 2 ** (header_byte & 3)
        return (
            header_byte >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start]),
        )
    if length < 192:
        start = offset + 2
    elif length < 224:
        start = offset + 3
        length = (length - 192) * 256 + data[offset + 2] + 192
    else:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return header_byte & 0x3F, start, start + length
