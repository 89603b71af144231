"""Boundary tests for reports at default and custom thresholds, with hand-computed results."""

import pytest

from logweir.functions.times import DAY, HOUR
from logweir.plans.arrivals import collector_silences
from logweir.plans.clients import client_peak_rate, client_sessions
from logweir.plans.delivery import retries_by_hour
from logweir.plans.incidents import error_episodes, traffic_spikes
from logweir.plans.latency import latency_regressions
from logweir.plans.reports import report_gaps
from logweir.plans.windows import collector_window_replay
from logweir.schemas import TABLE_SCHEMAS
from tests.support import timestamp_at, make_log_entry, make_message, table, values

ONE_MICROSECOND = 1e-6


@pytest.fixture
def log(spark):
    return lambda *records: table(spark, "access_log", records)


def test_session_continues_at_exact_gap_threshold(log):
    log_df = log(
        make_log_entry(2, 0, request="GET /second"),
        make_log_entry(1, 0, request="GET /first"),
        make_log_entry(3, 1_800, status=400),
        make_log_entry(4, 3_600 + ONE_MICROSECOND, status=600),
    )
    columns = ("session_start", "session_end", "error_count", "first_path", "last_path")
    assert values(client_sessions(log_df), *columns) == [
        (timestamp_at(0), timestamp_at(1_800), 1, "/first", "/shop"),
        (
            timestamp_at(3_600 + ONE_MICROSECOND),
            timestamp_at(3_600 + ONE_MICROSECOND),
            0,
            "/shop",
            "/shop",
        ),
    ]
    assert values(client_sessions(log_df, gap_seconds=1_799), "request_count") == [
        1,
        1,
        2,
    ]


def test_peak_rate_excludes_request_exactly_one_minute_earlier(log):
    log_df = log(
        *[
            make_log_entry(0, seconds)
            for seconds in (0, 0, 60, 100, 120 - ONE_MICROSECOND, 300, 300, 300)
        ]
    )
    assert values(client_peak_rate(log_df), "peak_rate", "peak_at") == [
        (3, timestamp_at(120 - ONE_MICROSECOND))
    ]
    assert values(client_peak_rate(log_df, 120), "peak_rate", "peak_at") == [
        (5, timestamp_at(120 - ONE_MICROSECOND))
    ]


def test_error_episode_thresholds_are_inclusive(log):
    def make_minute_entries(minute: int, request_count: int) -> list:
        return [
            make_log_entry(0, 60 * minute, status=200 if n else 500)
            for n in range(request_count)
        ]

    log_df = log(
        *make_minute_entries(0, 10),
        *make_minute_entries(1, 10),
        *make_minute_entries(2, 11),
        *make_minute_entries(3, 10),
        *make_minute_entries(4, 9),
    )
    columns = ("episode_start", "episode_end")
    assert values(error_episodes(log_df), *columns) == [
        (timestamp_at(0), timestamp_at(120)),
        (timestamp_at(180), timestamp_at(240)),
    ]
    assert values(error_episodes(log_df, min_requests=9), "request_count") == [19, 20]
    assert values(error_episodes(log_df, min_share=0.09), *columns) == [
        (timestamp_at(0), timestamp_at(240))
    ]


def test_no_spike_at_exactly_three_times_baseline(log):
    counts_by_minute = {0: 400, 60: 20, 61: 19, 200: 20}
    log_df = log(
        *[
            make_log_entry(0, 60 * minute)
            for minute, n in counts_by_minute.items()
            for _ in range(n)
        ]
    )

    def get_spike_minutes(**thresholds) -> list:
        return values(traffic_spikes(log_df, **thresholds), "minute_start")

    assert get_spike_minutes() == [timestamp_at(60 * 200)]
    assert (
        get_spike_minutes(factor=2.9)
        == get_spike_minutes(baseline_minutes=59)
        == [timestamp_at(60 * 60), timestamp_at(60 * 200)]
    )
    assert get_spike_minutes(min_requests=19) == [
        timestamp_at(60 * 61),
        timestamp_at(60 * 200),
    ]


def test_collector_silences_ignores_gap_of_exactly_five_minutes(log):
    east_entries = [
        make_log_entry(0, seconds)
        for seconds in (0, 300, 600 + ONE_MICROSECOND, 600 + ONE_MICROSECOND)
    ]
    log_df = log(
        *east_entries,
        *[
            make_log_entry(0, seconds, collector="west")
            for seconds in (300, 450, 600 + ONE_MICROSECOND)
        ],
    )
    columns = ("silent_from", "silent_until", "backlog_rows", "rows_elsewhere")
    assert values(collector_silences(log_df), *columns) == [
        (timestamp_at(300), timestamp_at(600 + ONE_MICROSECOND), 2, 1)
    ]
    assert values(collector_silences(log_df, min_seconds=299), "silent_from") == [
        timestamp_at(0),
        timestamp_at(300),
    ]


def test_latency_regression_requires_twenty_requests_on_both_days(log):
    def make_day_entries(day: int, request_count: int, latency_step: float) -> list:
        return [
            make_log_entry(0, day * DAY, response_time=latency_step * n)
            for n in range(1, request_count + 1)
        ]

    log_df = log(
        *make_day_entries(0, 20, 0.25),
        *make_day_entries(1, 21, 0.5),
        *make_day_entries(2, 19, 1.0),
        *make_day_entries(4, 20, 1.0),
    )
    columns = ("request_count", "previous_p95_rt", "p95_rt", "p95_ratio")
    assert values(latency_regressions(log_df), *columns) == [(21, 5, 10, 2)]
    lower_threshold_df = latency_regressions(log_df, min_requests=19)
    assert values(lower_threshold_df, *columns) == [(19, 10, 19, 1.9), (21, 5, 10, 2)]


def test_record_is_late_after_next_window_starts(log):
    log_df = log(
        make_log_entry(1, 5, ts=timestamp_at(5 - ONE_MICROSECOND)),
        make_log_entry(2, 5),
        make_log_entry(3, 5, ts=timestamp_at(5 - ONE_MICROSECOND)),
    )
    columns = ("window_start", "total_requests", "late_requests")
    assert values(collector_window_replay(log_df), *columns) == [
        (timestamp_at(0), 1, 0),
        (timestamp_at(5), 2, 1),
    ]
    assert values(collector_window_replay(log_df, 10), *columns) == [
        (timestamp_at(0), 3, 0)
    ]


def test_retries_exclude_redeliveries_and_count_in_original_hour(spark):
    redelivered = make_message(1, "once")
    messages = [
        redelivered,
        redelivered,
        make_message(2, "again", HOUR - 1),
        make_message(3, "later", HOUR),
    ]
    messages += [
        make_message(2, "again", HOUR + 2, partition_no=1),
        make_message(4, None),
        make_message(5, None),
    ]
    columns = (
        "hour_start",
        "distinct_values",
        "surplus_messages",
        "longest_delay_seconds",
    )
    retries_df = retries_by_hour(table(spark, "topic_messages", messages))
    assert values(retries_df, *columns) == [
        (timestamp_at(0), 2, 1, 3),
        (timestamp_at(HOUR), 1, 0, 0),
    ]


def test_adjacent_or_nested_windows_produce_no_gap(spark):
    windows = [
        (0, 5),
        (5, 60),
        (10, 15),
        (62, 62),
        (65, 70),
        (70 + ONE_MICROSECOND, 75),
    ]
    base_report = dict.fromkeys(TABLE_SCHEMAS["window_reports"]) | {"collector": "edge"}
    reports = [
        base_report
        | {"window_start": timestamp_at(start), "window_end": timestamp_at(end)}
        for start, end in windows
    ]
    gaps_df = report_gaps(table(spark, "window_reports", reports))
    assert values(gaps_df, "gap_start", "gap_seconds") == [
        (timestamp_at(60), 5),
        (timestamp_at(70), ONE_MICROSECOND),
    ]
