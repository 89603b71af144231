"""Secret detection and redaction, with structural verification of encoded secrets.

Three plain regexes match credential assignments, access key IDs and long hex strings. Any other
base64 or hex string is only a candidate: it is decoded and reported if the bytes parse as a
private key or signed token, or are text containing one. This avoids redacting images, certificates
and random identifiers. The scan runs in a single pass with no shuffle.
"""

import base64
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from logweir.llm.frames import annotate
from logweir.llm.key_formats import detect_private_key, detect_token_kind

Span = tuple[str, int, int]

# Each plain kind maps to a regex that captures the secret, and the secret's minimum length.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
PLAIN_KINDS = tuple(_PLAIN_PATTERNS)

# Matches a superset of all findings, so most texts are ruled out by one fast regex pass.
_PREFILTER_PATTERN = "|".join(
    [
        rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=]""",
        r"[\w+/-]{20}",
        r"(?:[0-9A-Fa-f]{2}(?:[:\s]|\\[rn])*){16}",
    ]
)


class _Encoding(NamedTuple):
    """Patterns and decoder for a binary-to-text encoding.

    `run` matches an encoded block and `line` matches each line in it. `group` is the number of
    digits in a byte-aligned group, and `bits` is the number of bits per digit.
    """

    run: re.Pattern
    line: re.Pattern
    group: int
    bits: int
    decode: Callable[[str], bytes]


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a final digit that forms no byte."""
    valid_length = len(digits) - (len(digits) % 4 == 1)
    return base64.b64decode(
        digits[:valid_length].replace("-", "+").replace("_", "/") + "=="
    )


# Matches a literal line break or an escaped one inside a JSON string.
_LINE_BREAK = r"(?:[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+)"
_HEX = re.compile(rf"(?:[0-9A-Fa-f]{{2}}:?{_LINE_BREAK}?){{32,}}+")
_BASE64 = re.compile(rf"(?a)(?<!\\)[\w+/-]{{40,}}+(?:(?:{_LINE_BREAK}| )[\w+/-]++)*+")
_ENCODINGS = (
    _Encoding(_HEX, re.compile("[0-9A-Fa-f]+"), 2, 4, _from_hex),
    _Encoding(_BASE64, re.compile(r"(?a)(?<!\\)[\w+/-]+"), 4, 6, _from_base64),
)

_TEXT = re.compile(rb"[^\x00-\x08\x0e-\x1f]*")
_PADDING = re.compile("={0,2}")
_DOTTED_TOKEN = re.compile(r"(?a)(?<![\w-])e[wy][\w-]{8,}+(?:\.[\w-]*+){2,4}")
_ARMOR_HEADER = re.compile(r"-----BEGIN [A-Z0-9 ]+-----(?:\s|\\[rn]|\w+: [^\n]*\n)*+\Z")
_ARMOR_FOOTER = re.compile(r"(?:\s|\\[rn]|=[A-Za-z0-9+/]{4})*+-----END [A-Z0-9 ]+-----")
_ARMOR_SEARCH_CHARS = 256
_MIN_LINE_LENGTH = 40
_MAX_DECODE_DEPTH = 3


def scan_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Add `secrets`, a list of (kind, start, end) spans, and `redacted_text`.

    Offsets are in code points and end-exclusive. An assignment's span starts at its keyword, but
    only the value is redacted. Spans are sorted by start, then in `PLAIN_KINDS` order with verified
    kinds last. Spans of different kinds may overlap and are merged for redaction. A null text has
    no secrets and stays null. Rows are scanned independently, so IDs, duplicates and empty tables
    need no special handling.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row_idx].as_py()
            if spans := find_secrets(text):
                secrets[row_idx], redacted[row_idx] = spans, _redact(
                    text, spans, placeholder
                )
        return {"secrets": secrets, "redacted_text": redacted}

    schema = "secrets array<struct<kind: string, start: long, end: long>>, redacted_text string"
    scanned = annotate(documents, scan_batch, schema)
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in `text`, in the format and order used by `scan_secrets`."""
    plain_spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _PLAIN_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*plain_spans, *_find_verified_secrets(text, 0)], key=lambda span: span[1]
    )


def _find_verified_secrets(text: str, depth: int) -> Iterator[Span]:
    for match in _DOTTED_TOKEN.finditer(text):
        # A three-part token may be followed by a full stop and unrelated text.
        for num_parts in (5, 3):
            parts = match[0].split(".")[:num_parts]
            if kind := detect_token_kind([_from_base64(part) for part in parts]):
                yield kind, match.start(), match.start() + len(".".join(parts))
                break

    # Mask the dashes in ASCII armor lines, which would otherwise match as URL-safe base64.
    masked_text = text.replace("-----", ".....")
    for encoding in _ENCODINGS:
        for block in encoding.run.finditer(masked_text):
            lines = list(encoding.line.finditer(masked_text, *block.span()))
            for kind, start, end in _find_encoded_secrets(lines, encoding, depth):
                end = _PADDING.match(text, end).end()
                header = _ARMOR_HEADER.search(
                    text, max(0, start - _ARMOR_SEARCH_CHARS), start
                )
                footer = _ARMOR_FOOTER.match(text, end)
                yield kind, header.start() if header else start, (
                    footer.end() if footer else end
                )


def _find_encoded_secrets(
    lines: list[re.Match], encoding: _Encoding, depth: int
) -> Iterator[Span]:
    """Yield the secret spans in an encoded block.

    A secret must start at the first line or at a line of at least `_MIN_LINE_LENGTH` characters.
    Its end is determined from the decoded content.
    """
    digits = "".join(line[0] for line in lines)
    line_offsets = [0, *accumulate(len(line[0]) for line in lines)]
    # Decode once per alignment and reuse it for every start offset to keep the runtime linear.
    decoded_by_shift = [
        memoryview(encoding.decode(digits[shift:])) for shift in range(encoding.group)
    ]

    consumed = 0
    for line, start in zip(lines, line_offsets):
        if start < consumed or start and len(line[0]) < _MIN_LINE_LENGTH:
            continue
        shift = start % encoding.group
        payload = decoded_by_shift[shift][(start - shift) * encoding.bits // 8 :]
        if key := detect_private_key(payload):
            kind = key[0]
            consumed = start + math.ceil(8 * key[1] / encoding.bits)
        else:
            # Text has no length field, so stop at the last line that decodes entirely to text.
            text = _TEXT.match(payload)[0]
            text_end = start + math.ceil(8 * len(text) / encoding.bits)
            consumed = line_offsets[bisect_right(line_offsets, text_end) - 1]
            kind = consumed > start and _detect_wrapped_kind(
                text.decode("latin-1"), depth + 1
            )
        if kind:
            last_idx = bisect_left(line_offsets, consumed) - 1
            yield kind, line.start(), lines[last_idx].start() + consumed - line_offsets[
                last_idx
            ]


def _detect_wrapped_kind(text: str, depth: int) -> str | None:
    inner_span = (
        next(_find_verified_secrets(text, depth), None)
        if depth <= _MAX_DECODE_DEPTH
        else None
    )
    return inner_span and f"wrapped_{inner_span[0].removeprefix('wrapped_')}"


def _get_redaction_range(text: str, kind: str, start: int, end: int) -> tuple[int, int]:
    """Return the capture group's range for a plain kind, or the full span for a verified kind."""
    if kind not in _PLAIN_PATTERNS:
        return start, end
    pattern, _ = _PLAIN_PATTERNS[kind]
    return pattern.match(text, start, end).span(1)


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(_get_redaction_range(text, *span) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
