"""Test column expressions against hand-written cases and Python's built-in string handling."""

import math
import struct
import sys
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from logweir.functions import addresses, numbers, paths, statuses, times, validation
from logweir.plans.windows import window_start
from tests.support import timestamp_at, make_log_entry, rows, table


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each input to its expected output."""

    def check_cases(column_fn, data_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [[value] for value in cases], f"value {data_type}"
        )
        results = rows(input_df.select(column_fn(col("value")).alias("result")))
        assert (
            dict(zip(cases, (row["result"] for row in results), strict=True)) == cases
        )

    return check_cases


def test_strict_path_extracts_text_between_first_two_spaces(check):
    cases = {
        "GET /a HTTP/1.1": "/a",
        "GET /a ": "/a",
        "GET  HTTP/1.1": "",
        " GET /a x": "GET",
    }
    fallback_cases = dict.fromkeys(
        ["GET /a", "GET\t/a\tx", "GET", "", None], "/unknown"
    )
    check(paths.strict_path, "string", cases | fallback_cases)


def test_lenient_path_extracts_second_token(check):
    cases = {
        "GET /a": "/a",
        "GET  HTTP/1.1": "HTTP/1.1",
        " GET /a x": "/a",
        "GET\t/a\nx": "/a",
    }
    check(
        paths.lenient_path,
        "string",
        cases | dict.fromkeys(["GET", "GET ", " ", "", None], "/"),
    )


def test_lenient_path_splits_on_same_whitespace_as_python(check):
    requests = [
        f"GET{chr(codepoint)}/a{chr(codepoint)}b c"
        for codepoint in [*range(0x3100), 0xFEFF, 0x1F331]
    ]
    check(
        paths.lenient_path,
        "string",
        {request: request.split()[1] for request in requests},
    )


def test_is_valid_path_accepts_only_allowed_characters(check):
    valid = dict.fromkeys(["/", "/api/users", "/a.b_c-d/9", "/" + "x" * 100_000], True)
    invalid = dict.fromkeys(
        ["invalid", "", "/a?b", "/a\n", "/caf\xe9", "/a b", None], False
    )
    check(paths.is_valid_path, "string", valid | invalid)


def test_path_segments_excludes_query_string_and_empty_segments(check):
    check(
        paths.path_segments,
        "string",
        {"//a/../b/?c/d": ["a", "..", "b"], "/": [], "?x": []},
    )


def test_address_checks_differ_only_on_octet_range_and_non_ascii_digits(check):
    valid = dict.fromkeys(
        ["192.168.1.1", "0.0.0.0", "255.255.255.255", "001.02.3.099"], True
    )
    invalid = dict.fromkeys(
        ["1.2.3", "1.2.3.4\n", " 1.2.3.4", "1234.1.1.1", "", None], False
    )
    valid_format_only = [
        "999.999.999.999",
        "1.2.3.256",
        "\N{ARABIC-INDIC DIGIT ONE}.2.3.4",
    ]
    check(
        addresses.has_address_shape,
        "string",
        valid | invalid | dict.fromkeys(valid_format_only, True),
    )
    check(
        addresses.has_valid_octets,
        "string",
        valid | invalid | dict.fromkeys(valid_format_only, False),
    )


def test_mask_address_keeps_first_two_of_four_octets_and_is_idempotent(check):
    cases = {
        "10.1.2.3": "10.1.0.0",
        "a.b.c.d": "a.b.0.0",
        "...": "..0.0",
        "1.2.3.": "1.2.0.0",
    }
    cases |= dict.fromkeys(["1.2.3", "1.2.3.4.", "....", "bad", "", None], "0.0.0.0")
    check(
        addresses.mask_address,
        "string",
        cases | {masked: masked for masked in cases.values()},
    )


def test_status_classes_by_range_and_by_list(check):
    unclassified = dict.fromkeys([199, 600, 20, 2000, -200, None])
    listed = {200: "2xx", 304: "3xx", 403: "4xx", 502: "5xx"}
    unlisted = {206: "2xx", 399: "3xx", 401: "4xx", 599: "5xx"}
    check(statuses.range_class, "int", unclassified | listed | unlisted)
    check(statuses.listed_class, "int", unclassified | listed | dict.fromkeys(unlisted))


def test_plain_decimal_uses_shortest_round_trip_representation(check):
    rng = Random(1)
    random_doubles = struct.unpack("500d", rng.randbytes(4_000))
    typical_values = [
        round(rng.uniform(-1e3, 1e5), rng.randrange(12)) for _ in range(500)
    ]
    values = [
        100.0,
        -0.5,
        12_500_000.0,
        1e-7,
        2e23,
        5e-324,
        sys.float_info.max,
        *typical_values,
    ]
    cases = {value: f"{Decimal(repr(value)).normalize():f}" for value in values}
    special_cases = {
        0.0: "0",
        math.nan: "NaN",
        math.inf: "inf",
        -math.inf: "-inf",
        None: None,
    }
    check(numbers.plain_decimal, "double", cases | special_cases)

    def round_trip(value: Column) -> Column:
        return numbers.plain_decimal(value).cast("double")

    check(
        round_trip,
        "double",
        {value: value for value in random_doubles if math.isfinite(value)},
    )


def test_floor_division_is_exact_for_large_and_negative_values(check):
    values = [0, 6, 7, -1, -7, -8, 2**62 + 1, -(2**62) - 1]
    check(
        lambda value: numbers.floor_div(value, 7), "bigint", {n: n // 7 for n in values}
    )


def test_boundary_timestamp_belongs_to_next_window(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    cases = {
        timestamp_at(4.999999): timestamp_at(0),
        timestamp_at(5): timestamp_at(5),
        before_epoch: before_epoch.replace(second=55),
    }
    check(lambda _: window_start(5, "value"), "timestamp", cases)


def test_weekly_windows_start_on_monday(check):
    monday = timestamp_at(2 * times.DAY)
    cases = {
        monday: monday,
        timestamp_at(2 * times.DAY - 1): timestamp_at(-5 * times.DAY),
    }
    check(lambda _: window_start(times.WEEK, "value"), "timestamp", cases)


def test_date_extraction_uses_utc(check):
    check(
        times.utc_date,
        "timestamp",
        {timestamp_at(-1e-6): date(2025, 3, 28), timestamp_at(0): date(2025, 3, 29)},
    )


def test_validation_errors_are_ordered_and_include_invalid_values(spark):
    log_rows = [
        make_log_entry(1, status=100, response_time=60.0),
        make_log_entry(
            2,
            remote_addr="invalid",
            request="GET bad x",
            status=999,
            response_time=100.0,
        ),
        make_log_entry(
            3, remote_addr=None, request=None, status=None, response_time=None
        ),
        make_log_entry(
            4, remote_addr="999.1.1.1", request="GET", response_time=math.nan
        ),
    ]
    errors_col = validation.validation_errors().alias("errors")
    assert [
        row["errors"]
        for row in rows(table(spark, "access_log", log_rows).select(errors_col))
    ] == [
        [],
        [
            "Invalid IP",
            "Invalid path",
            "Invalid status: 999",
            "Invalid response time: 100",
        ],
        [
            "Invalid IP",
            "Invalid path",
            "Invalid status: null",
            "Invalid response time: null",
        ],
        ["Invalid response time: NaN"],
    ]
