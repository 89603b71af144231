"""Tests for decoding and encoding JSON lines and messages. The malformed inputs are synthetic."""

import json
import math
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit, raise_error

from logweir.queries import topics
from logweir.schemas import RECORD_SCHEMA, WINDOW_STATS_SCHEMA, ColumnTypes, json_key
from logweir.sources import jsonl, kafka, messages
from logweir.sources.json_objects import decode_objects, decode_trusted_objects
from logweir.sources.tables import read_table
from tests.support import (
    Record,
    assert_same_rows,
    timestamp_at,
    make_log_entry,
    make_message,
    rows,
    table,
    values,
)


def decode(spark, payloads: list[str | None]) -> list[Record]:
    lines_df = spark.createDataFrame([[text] for text in payloads], "text string")
    return rows(decode_objects(lines_df, "text", RECORD_SCHEMA))


def assert_field_parses(spark, field_name: str, cases: dict) -> None:
    """Assert that each JSON value parses as expected without corrupting a sibling field."""
    payloads = [
        f'{{"{json_key(field_name)}": {value}, "remote_addr": "kept"}}'
        for value in cases
    ]
    decoded = decode(spark, payloads)
    assert dict(zip(cases, (row[field_name] for row in decoded), strict=True)) == cases
    assert {row["remote_addr"] for row in decoded} == {"kept"}


def nullify_unsupported_json_values(row: Record, schema: ColumnTypes) -> Record:
    def is_json_compatible(value) -> bool:
        return not isinstance(value, float) or math.isfinite(value)

    return {
        name: row[name] if is_json_compatible(row[name]) else None for name in schema
    }


def parse_in_python(text: str, schema: ColumnTypes) -> Record:
    fields = json.loads(text, parse_constant=pytest.fail)
    record = {name: fields.pop(json_key(name), None) for name in schema}
    assert not fields
    timestamp_columns = [
        name for name, dtype in schema.items() if dtype == "timestamp" and record[name]
    ]
    return record | {
        name: datetime.fromisoformat(record[name]) for name in timestamp_columns
    }


def test_decode_accepts_only_a_single_strict_json_object(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r\n', '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        "{},1",
    ]
    nonstandard = [
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        "{/**/}",
    ]
    decoded = decode(spark, valid + invalid + nonstandard)
    assert [row["text"] for row in decoded if row["is_object"]] == valid


def test_decode_matches_python_json_on_fuzzed_input(spark):
    rng = Random(9)
    record = {
        "request": 'caf\xe9 "a"',
        "status": 200,
        "x": [{}, None],
        "response_time": -1.5e-7,
    }
    tokens = [
        *'{}[]",:\\ \t01.eE-+',
        "",
        "",
        "null",
        "true",
        '"status":7,',
        '"request":{},',
    ]
    field_types = {"request": [str], "status": [int], "response_time": [int, float]}

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = text[:index] + rng.choice(tokens) + text[index + rng.randrange(3) :]
        return text

    def build_expected_row(text: str) -> Record:
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        fields = parsed if isinstance(parsed, dict) else {}
        valid_fields = {
            key: value
            for key, value in fields.items()
            if type(value) in field_types.get(key, [])
        }
        return (
            {"is_object": isinstance(parsed, dict)}
            | dict.fromkeys(field_types)
            | valid_fields
        )

    decoded = decode(spark, [mutate(json.dumps(record)) for _ in range(10_000)])
    assert sum(row["is_object"] for row in decoded) > 1_000
    for row in decoded:
        assert row == row | build_expected_row(row["text"])


def test_status_accepts_only_32_bit_integer_literals(spark):
    invalid = [
        '"200"',
        "200.0",
        "2e2",
        "2147483648",
        "1" + "0" * 50,
        "true",
        "null",
        "[200]",
    ]
    assert_field_parses(
        spark, "status", {"200": 200, "-2147483648": -(2**31)} | dict.fromkeys(invalid)
    )


def test_response_time_accepts_any_json_number(spark):
    numbers = ["1", "-0.5", "1E-3", "0.1234567890123456789", "1" + "0" * 50]
    invalid = dict.fromkeys(['"0.5"', "false", "{}", "null"])
    assert_field_parses(
        spark, "response_time", {text: float(text) for text in numbers} | invalid
    )


def test_string_fields_accept_only_strings_and_decode_escapes(spark):
    strings = [
        "",
        " padded ",
        'quote " and \\',
        "line\nbreak\x00",
        "caf\xe9 " + chr(0x1F331),
    ]
    invalid = dict.fromkeys(["5", "true", '["a"]', '{"a":"b"}', "null"])
    assert_field_parses(
        spark, "request", {json.dumps(text): text for text in strings} | invalid
    )


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    equivalent_timestamps = [
        '"2025-03-29T00:00:01.123456Z"',
        '"2025-03-29t00:00:01.123456999z"',
        '"2025-03-29T05:30:01.1234569+05:30"',
        '"2025-03-28T16:00:01.123456-08:00"',
        '"2025-03-29T19:00:01.123456+19:00"',
        '"2025-03-28T00:01:01.123456-23:59"',
        "1743206401.123456",
        "1743206401.123456999",
        "1.743206401123456e9",
        "1.7432064011234569999999999999999999999999e9",
        "17432064011234569999E-10",
    ]
    unparseable = [
        '"2025-03-29"',
        '"2025-03-29T00:00:00"',
        '"2025-02-30T00:00:00Z"',
        '"now"',
    ]
    unparseable += ['"2025-03-29T00:00:00+24:00"', '"2025-03-29T00:00:00+01:60"']
    invalid = ['"1743206401"', '""', "1e30", "true"]
    cases = dict.fromkeys(
        equivalent_timestamps, timestamp_at(1.123456)
    ) | dict.fromkeys(unparseable + invalid)
    assert_field_parses(spark, "ts", cases | {"1743206400": timestamp_at(0)})


def test_keys_are_top_level_case_sensitive_and_last_duplicate_wins(spark):
    payloads = ['{"Status":1}', '{"a":{"status":1}}', '{"status":1,"status":null}']
    decoded = decode(spark, [*payloads, '{"status":"x","STATUS":3,"status":2}'])
    assert [row["status"] for row in decoded] == [None, None, None, 2]


@pytest.mark.parametrize(
    ("query", "source", "identifier", "columns", "topic", "key"),
    [
        (
            topics.entry_messages,
            "access_log",
            "entry_id",
            RECORD_SCHEMA,
            "logs",
            "remote_addr",
        ),
        (
            topics.window_stats_messages,
            "window_reports",
            "report_id",
            WINDOW_STATS_SCHEMA,
            "aggregated",
            "top_path",
        ),
    ],
    ids=["entries", "statistics"],
)
def test_encoded_messages_match_source_rows(
    spark, tables, query, source, identifier, columns, topic, key
):
    source_by_id = {
        row[identifier]: row for row in rows(read_table(spark, tables, source))
    }
    message_rows = rows(query(spark, tables))
    assert sorted(row[identifier] for row in message_rows) == sorted(source_by_id)
    for row in message_rows:
        source_row = source_by_id[row[identifier]]
        assert (row["topic"], row["msg_key"]) == (topic, source_row[key] or "")
        assert parse_in_python(
            row["msg_value"], columns
        ) == nullify_unsupported_json_values(source_row, columns)


def test_records_round_trip_through_messages_and_files(spark, awkward_tables, output):
    log_df = read_table(spark, awkward_tables, "access_log")
    expected = [
        nullify_unsupported_json_values(row, RECORD_SCHEMA) for row in rows(log_df)
    ]
    messages_df = messages.encode_entries(log_df)
    assert_same_rows(
        messages.topic_records(messages_df).select(*RECORD_SCHEMA), expected
    )
    assert_same_rows(
        decode_trusted_objects(messages_df, "msg_value", RECORD_SCHEMA), expected
    )

    jsonl.write_records(log_df, output)
    assert_same_rows(jsonl.read_written_records(spark, output), expected)
    assert_same_rows(
        jsonl.line_records(jsonl.read_lines(spark, output)).select(*RECORD_SCHEMA),
        expected,
    )


def test_read_lines_preserves_source_file_name(spark, tmp_path):
    (tmp_path / "a b+c%41.jsonl").write_text("one\n\ntwo")
    lines = rows(jsonl.read_lines(spark, str(tmp_path)))
    assert lines == [
        {"file_name": "a b+c%41.jsonl", "raw_line": x} for x in ["one", "", "two"]
    ]


def test_file_name_is_relative_to_input_path(spark, tmp_path):
    for host in ("h1", "h2"):
        (tmp_path / host).mkdir()
        (tmp_path / host / "logs.jsonl").write_text("line")
    all_files = ["h1/logs.jsonl", "h2/logs.jsonl"]
    cases = {
        "": all_files,
        "/": all_files,
        "/h*/*.jsonl": all_files,
        "/h1/logs.jsonl": ["logs.jsonl"],
    }
    for suffix, expected in cases.items():
        assert (
            values(jsonl.read_lines(spark, f"{tmp_path}{suffix}"), "file_name")
            == expected
        )


def test_encode_entries_sets_sent_at_to_current_time(spark):
    start_time = datetime.now().astimezone()
    [message] = rows(
        messages.encode_entries(table(spark, "access_log", [make_log_entry(1)]))
    )
    assert start_time <= message["sent_at"] <= datetime.now().astimezone()


def test_kafka_uses_first_non_empty_broker_env_var(monkeypatch):
    assert not kafka.Kafka.from_environment().enabled
    monkeypatch.setenv("KAFKA_BOOTSTRAP", "")
    monkeypatch.setenv("KAFKA_BROKERS", "second.invalid:9092")
    assert kafka.Kafka.from_environment().servers == "second.invalid:9092"
    monkeypatch.setenv("KAFKA_BOOTSTRAP", "first.invalid:9092")
    assert kafka.Kafka.from_environment().servers == "first.invalid:9092"


def test_send_is_noop_and_subscribe_raises_without_broker(spark):
    kafka.Kafka().send(spark.range(1).select(raise_error("never evaluated")))
    with pytest.raises(ValueError, match="KAFKA_BOOTSTRAP"):
        kafka.Kafka().subscribe(spark, "logs")


def test_messages_round_trip_through_kafka_connector_schema(spark):
    original = make_message(7, "caf\xe9", msg_key="key", partition_no=3)
    kafka_df = kafka.to_kafka_rows(
        table(spark, "topic_messages", [original])
    ).withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(7).cast("bigint"),
            "timestamp": lit(timestamp_at(0)),
        }
    )
    assert rows(kafka.from_kafka_rows(kafka_df)) == [original]
