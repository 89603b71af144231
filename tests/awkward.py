"""Small edge-case input tables with ties, boundary values, hot keys, nulls and corrupt records.

All data is synthetic, including the truncated JSON and the JSON with mismatched types.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from logweir.schemas import (
    STATUS_CLASS_COLUMNS,
    RECORD_SCHEMA,
    WINDOW_STATS_SCHEMA,
    json_key,
)
from tests.support import Record, timestamp_at, make_log_entry, make_message

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_WORDS = [
    "a",
    "A",
    "",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    chr(0xFF5E),
    chr(0x1F331),
]

_ADDRESSES = [
    *[f"10.{n % 3}.0.{n}" for n in range(40)],
    *_WORDS,
    *[
        None,
        "999.1.1.1",
        "001.02.3.4",
        "1.2.3",
        "1.2.3.4.5",
        "...",
        "1.2.3.4\n",
        " 1.2.3.4",
        "::1",
    ],
    "\N{ARABIC-INDIC DIGIT ONE}.2.3.4",
]
_REQUESTS = [
    *[f"GET /{word} HTTP/1.1" for word in _WORDS] * 4,
    *[f"GET /gone/{n} HTTP/1.1" for n in range(12)],
    *[
        "GET /a/b/c/d?x=/y HTTP/1.1",
        "GET //a//b/ HTTP/1.1",
        "GET ?q HTTP/1.1",
        'GET /"\\ x',
    ],
    *[
        None,
        "",
        " ",
        "GET",
        "GET /a",
        "GET  HTTP/1.1",
        " GET /a x",
        "GET\t/a\x1fb",
        "GET /a\n x",
    ],
    "GET\N{NO-BREAK SPACE}/a\N{EM SPACE}b c d",
    f"GET /{'long' * 2000} HTTP/1.1",
]
_STATUSES = [
    *[200] * 8,
    201,
    206,
    301,
    307,
    404,
    429,
    500,
    500,
    504,
    100,
    199,
    599,
    99,
    600,
    -1,
    0,
]
_EDGE_CASE_RESPONSE_TIMES = [
    0.0,
    -0.0,
    60.0,
    60.001,
    -0.5,
    -1e-7,
    1.25e7,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
_USER_AGENTS = [
    *["Browser/1.0 (desk)"] * 5,
    "Browser/2.0",
    "browser 3/1",
    "bot",
    "",
    "/x",
    None,
]

# Burst start offsets in seconds. Two bursts span midnight, and one of those spans a week boundary.
_BURST_OFFSETS = [0, 3_900, 86_340, 90_000, 172_740, 180_000]
_SECOND_OFFSETS = [0, 0, 1, 5, 10, 55, 60, 60, 65, 120, 300, 360, 661, 2_461]
_ARRIVAL_DELAYS = [0, 0, 0, 0, 1, 5, 60, 65, 300, 4_000, -10]
_MICROSECOND_OFFSETS = [0, 0, 0, 1e-6, -1e-6]

_MALFORMED_JSON = [
    *[
        "",
        " \t",
        "plain text",
        "null",
        "12",
        '"text"',
        "[]",
        '[{"status":200}]',
        "{",
        "}",
    ],
    *[
        '{"status":200',
        '{"status":200} x',
        '{"status":200}{}',
        '{"status":200},1',
        '{"a":1}]',
    ],
    *["{'status':200}", '{"status":200,}', '{"response_time":NaN}', '{"status":0200}'],
    '{"request":"a\tb"}',
]
_EDGE_CASE_JSON = [
    *["{}", ' \t{"status":204} ', '{"Status":200,"":1,"a.b":true," status":2}'],
    '{"status":"200","response_time":"0.5","request":5,"remote_addr":["x"],"user_agent":{}}',
    '{"status":200.0,"response_time":1,"timestamp":"1743206400"}',
    '{"status":2e2,"response_time":1E-3,"timestamp":1.7432064e9}',
    '{"status":2147483648,"response_time":true,"timestamp":"2025-03-29 00:00:00Z"}',
    '{"status":500,"status":"x","request":1,"request":"GET /twice x","timestamp":-0.5}',
    '{"nested":{"status":200,"total_requests":1},"request":"total_requests","timestamp":1e15}',
    '{"total_requests":null,"timestamp":"2025-02-30T00:00:00Z"}',
    '{"total_requests":"7","start":1743206400,"end":"soon","unique_ips":1.0,"top_path":3}',
    '{"total_requests":false,"status_2xx":9223372036854775807,"status_3xx":9223372036854775808}',
    '{"total' + "\\" + 'u005frequests":3,"start":"2025-03-29t00:00:00.1234569z"}',
]


def generate_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = Random(seed)
    access_log = _generate_access_log(rng)
    reports = _generate_window_reports(rng)
    raw_lines = (
        [_to_random_json(row, RECORD_SCHEMA, rng) for row in access_log[:500]]
        + _MALFORMED_JSON
        + _EDGE_CASE_JSON
    )
    report_payloads = [
        _to_random_json(row, WINDOW_STATS_SCHEMA, rng) for row in reports[:60]
    ]
    return {
        "access_log": access_log,
        "log_lines": _generate_log_lines(raw_lines[50:], rng),
        "topic_messages": _generate_topic_messages(
            [*raw_lines[:400], *raw_lines[450:], *report_payloads, None], rng
        ),
        "window_reports": reports,
        "path_shards": [
            {"shard_id": "B", "paths": ["/a", "/a", "/hot", None], "worker_id": "elm"},
            {"shard_id": "A", "paths": ["/a", "", "/unknown"], "worker_id": None},
            {"shard_id": "C", "paths": ["/never"], "worker_id": "elm"},
            {"shard_id": "D", "paths": [], "worker_id": "oak"},
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return timestamp_at(
        sum(map(rng.choice, [_BURST_OFFSETS, _SECOND_OFFSETS, _MICROSECOND_OFFSETS]))
    )


def _generate_access_log(rng: Random) -> list[Record]:
    def sample_with_skew(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def make_record() -> Record:
        request = sample_with_skew("GET /hot HTTP/1.1", _REQUESTS)
        typical_response_time = round(
            rng.lognormvariate(-2, 1.2), rng.choice([1, 3, 6])
        )
        return {
            "remote_addr": sample_with_skew("192.0.2.1", _ADDRESSES),
            "request": request,
            "status": (
                404 if "/gone" in str(request) else rng.choice([*_STATUSES, None])
            ),
            "response_time": rng.choice(
                [typical_response_time] * 50 + _EDGE_CASE_RESPONSE_TIMES
            ),
            "user_agent": rng.choice(_USER_AGENTS),
            "ts": _random_timestamp(rng),
        }

    records = [make_record() for _ in range(900)]
    records += (
        rng.choices(records, k=60)
        + [{key: make_log_entry(0)[key] for key in RECORD_SCHEMA}] * 300
    )
    records += [dict.fromkeys(RECORD_SCHEMA)] * 3 + [
        row | {"ts": None} for row in records[:25]
    ]
    rows = []
    for entry_id, record in zip(
        rng.sample(range(-3_000, 3_000), len(records)), records
    ):
        received_at = (record["ts"] or _random_timestamp(rng)) + timedelta(
            seconds=rng.choice(_ARRIVAL_DELAYS)
        )
        collector = sample_with_skew("east", ["west", "north", ""])
        rows.append(
            make_log_entry(
                entry_id, collector=collector, received_at=received_at, **record
            )
        )
    rows.append(
        make_log_entry(2**63 - 1, ts=datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC))
    )
    rows.append(make_log_entry(-(2**63), 200_000, collector="lone"))
    rng.shuffle(rows)
    return rows


def _generate_window_reports(rng: Random) -> list[Record]:
    def make_report(report_id: int) -> Record:
        start = timestamp_at(rng.choice(_BURST_OFFSETS) + 5 * rng.randrange(6))
        return {
            "report_id": report_id,
            "collector": rng.choice(["edge", "edge", "rim", ""]),
            "published_at": start + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS)),
            "window_start": start,
            "window_end": start + timedelta(seconds=rng.choice([5] * 9 + [0, -5, 60])),
            "total_requests": rng.choice([20, 20, 20, 9, 1, 0, -3]),
            "avg_response_time": rng.choice([0.2] * 20 + _EDGE_CASE_RESPONSE_TIMES),
            "max_response_time": rng.choice([0.9] * 30 + _EDGE_CASE_RESPONSE_TIMES),
            "min_response_time": rng.choice([0.2] * 30 + _EDGE_CASE_RESPONSE_TIMES),
            **{name: rng.choice([*range(7), None]) for name in STATUS_CLASS_COLUMNS},
            "unique_ips": rng.choice([1, 5, 9, 20, 21, 0, None]),
            "top_path": rng.choice([*_WORDS, None]),
        }

    reports = [
        make_report(report_id) for report_id in rng.sample(range(-500, 500), 200)
    ]
    return reports + rng.choices(reports, k=20) + reports[:1] * 100


def _to_random_json(row: Record, columns, rng: Random) -> str:
    """Serialize the columns to JSON with random key order, spacing, escaping and time format."""

    def to_json_value(value):
        if isinstance(value, datetime):
            tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
            iso_timestamp = value.astimezone(tz).isoformat()
            return rng.choice(
                [iso_timestamp, iso_timestamp.replace("+00:00", "Z"), value.timestamp()]
            )
        return None if isinstance(value, float) and not math.isfinite(value) else value

    names = [name for name in columns if row[name] is not None or rng.random() < 0.5]
    rng.shuffle(names)
    return json.dumps(
        {json_key(name): to_json_value(row[name]) for name in names},
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (", ", ": ")]),
    )


def _generate_log_lines(raw_lines: list[str], rng: Random) -> list[Record]:
    file_names = [
        "first.jsonl",
        "first.jsonl",
        "_x y+z=%41",
        "0001",
        "1",
        "dir/file",
        *_WORDS,
    ]
    return [
        {"line_id": 3 * index, "file_name": rng.choice(file_names), "raw_line": line}
        for index, line in enumerate(raw_lines + rng.choices(raw_lines, k=40))
    ]


def _generate_topic_messages(payloads: list[str | None], rng: Random) -> list[Record]:
    last_offsets: dict[tuple[str, int], int] = {}
    rows = []
    for payload in payloads + _EDGE_CASE_JSON + rng.choices(payloads, k=30):
        topic = rng.choice(["logs"] * 10 + ["aggregated", "other"])
        partition = rng.choice([0, 0, 1, 7])
        offset = last_offsets.get((topic, partition), 10) + rng.choice([1, 1, 1, 2, 9])
        last_offsets[topic, partition] = offset
        sent_at = _random_timestamp(rng)
        rows.append(
            make_message(
                offset, payload, topic=topic, partition_no=partition, sent_at=sent_at
            )
        )
    return rows + rng.choices(rows, k=40) + rows[:1] * 200
