"""Test secret scanning. All credentials, keys and tokens are fake, generated from random bytes."""

import base64
import json
import re
import textwrap
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.key_formats import detect_private_key
from logweir.llm.secret_scan import PLAIN_KINDS, find_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import rows, values

random_bytes = Random(8).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_der_sequence(*parts: bytes) -> bytes:
    return encode_der(0x30, *parts)


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armored(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{textwrap.fill(encoded(data), 64)}\n-----END {label}-----"


def encode_jose_token(header: object, *parts: bytes) -> str:
    segments = [json.dumps(header).encode(), *parts]
    return ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    findings = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end in findings
        if kind not in PLAIN_KINDS
    ]


ALGORITHM_IDENTIFIER = encode_der_sequence(encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der_sequence(
        encode_der(2, b"\0"), *[encode_der(2, random_bytes(65)) for _ in range(8)]
    ),
    "dsa_key": encode_der_sequence(
        encode_der(2, b"\0"), *[encode_der(2, random_bytes(41)) for _ in range(5)]
    ),
    "ec_key": encode_der_sequence(
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der_sequence(
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der_sequence(
        encode_der_sequence(encode_der(6, random_bytes(9)), ALGORITHM_IDENTIFIER),
        encode_der(4, random_bytes(64)),
    ),
    "pkcs12_store": encode_der_sequence(
        encode_der(2, b"\3"),
        encode_der_sequence(
            encode_der(6, random_bytes(9)),
            encode_der(0xA0, encode_der(4, random_bytes(90))),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(144)),
    "pgp_key": b"\xc5\x58\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(82)
    + b"\xb4\x04name",
}
SIGNED_JWT = encode_jose_token(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', random_bytes(32)
)


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize(
    "write",
    [
        armored,
        encoded,
        bytes.hex,
        lambda key: key.hex(":").upper(),
        lambda key: textwrap.fill(key.hex(), 60),
        lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
        lambda key: armored(key).replace("\n", "\r\n    "),
        lambda key: armored(key).replace("\n", "\\n"),
        lambda key: armored(key).replace("\n", " "),
    ],
)
def test_detects_exact_key_span_in_every_encoding(kind, write):
    secret = write(KEYS[kind])
    assert find_validated_secrets(f"\U0001f600 caf\xe9 {secret}\nand more words") == [
        (kind, secret)
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_ignores_truncated_keys(kind):
    assert find_validated_secrets(armored(KEYS[kind][:-3])) == []


@pytest.mark.parametrize(
    "text",
    [
        armored(random_bytes(300)),
        armored(
            encode_der_sequence(ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33))),
            "PUBLIC KEY",
        ),
        armored(
            encode_der_sequence(
                encode_der(2, random_bytes(129)), encode_der(2, b"\1\0\1")
            ),
            "RSA PUBLIC KEY",
        ),
        armored(
            encode_der_sequence(
                encode_der_sequence(encode_der(2, random_bytes(9))),
                ALGORITHM_IDENTIFIER,
                encode_der(3, random_bytes(65)),
            ),
            "CERTIFICATE",
        ),
        armored(KEYS["rsa_key"][:8] + b"\x42" + KEYS["rsa_key"][9:]),
        encode_jose_token({"typ": "JWT"}, b"{}", random_bytes(32)),
        encode_jose_token({"alg": "HS256"}, b"{}", random_bytes(9)),
        encode_jose_token({"alg": "none"}, b"{}", b""),
        encode_jose_token({"alg": ["HS256"]}, b"{}", random_bytes(32)),
        "eyewitnesses.example.com",
    ],
)
def test_secret_like_text_produces_no_false_positives(text):
    assert find_validated_secrets(text) == []


def test_detects_tokens_and_wrapped_keys():
    encrypted_token = encode_jose_token(
        {"alg": "dir", "enc": "A128GCM"},
        b"",
        random_bytes(12),
        random_bytes(20),
        random_bytes(16),
    )
    wrapped_key = encoded(json.dumps({"private_key": armored(KEYS["ec_key"])}).encode())
    assert find_validated_secrets(
        f"Use {SIGNED_JWT}.Then {encrypted_token}, or {wrapped_key}"
    ) == [
        ("signed_token", SIGNED_JWT),
        ("encrypted_token", encrypted_token),
        ("wrapped_ec_key", wrapped_key),
    ]


def test_detects_key_after_unrelated_base64_line():
    secret = encoded(KEYS["pkcs8_key"])
    for prefix in (random_bytes(33), random_bytes(48), random_bytes(90)):
        assert (
            find_validated_secrets(f"{encoded(prefix)}\n{secret} {secret}")
            == [("pkcs8_key", secret)] * 2
        )


def find_plain_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in (
            patterns | {"hex": ("[0-9a-f]+", 0, 24)}
        ).items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_matches_reference_regexes(spark):
    rng = Random(9)
    fragments = [
        "Token",
        "api_KEY",
        "to\u212aen",
        "passwd",
        "=",
        ": ",
        " ",
        "'",
        "AKIA",
        "\U0001f600",
    ]
    fragments += ["Q" * 8, "abc123" * 2, "f" * 11, "x.y", "\n"]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    scanned = rows(scan_secrets(make_documents(spark, enumerate(texts))))
    assert len(scanned) == len(texts)
    for row in scanned:
        assert [tuple(span.values()) for span in row["secrets"]] == find_plain_spans(
            row["text"] or ""
        )
    assert {span["kind"] for row in scanned for span in row["secrets"]} == set(
        PLAIN_KINDS
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark):
    key = KEYS["ec_key"]
    texts = [
        f'\xe9 token = "{SIGNED_JWT}" {key.hex()}!',
        key.hex(":"),
        "token: short",
        None,
    ]
    df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts * 2]), "secrets"
    )
    scanned = rows(scan_secrets(df))
    redacted = ['\xe9 token = "[SECRET]" [SECRET]!', "[SECRET]", "token: short", None]
    assert {row["text"]: row["redacted_text"] for row in scanned} == dict(
        zip(texts, redacted)
    )
    assert [row["key"] for row in scanned] == ["extra"] * 8
    assert rows(scan_secrets(df.limit(0))) == []


def test_redaction_preserves_assignment_key_unless_another_secret_overlaps(spark):
    texts = [
        "passwd: 'token=abcdef'",
        f"{'0' * 23}apikey=uvwxyz",
        f"AKIA{'Q' * 16}TOKEN=uvwxyz",
    ]
    scanned_df = scan_secrets(make_documents(spark, enumerate(texts)))
    redacted = ["passwd: '[SECRET]'", "[SECRET]pikey=[SECRET]", "[SECRET]=[SECRET]"]
    assert values(scanned_df, "doc_id", "redacted_text") == list(enumerate(redacted))


@pytest.mark.parametrize(
    "unit", ["a", "ey", "30", "ab:", "MIIB ", "A" * 40 + "\n", "token ", "-"]
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * (400_000 // len(unit)))
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(st.sampled_from(sorted(KEYS)), st.integers(0, 40), st.binary(max_size=6))
def test_corrupted_keys_do_not_raise(kind, offset, replacement):
    data = KEYS[kind][:offset] + replacement + KEYS[kind][offset + 2 :]
    assert (detect_private_key(data) or (None, 0))[1] <= len(data)
