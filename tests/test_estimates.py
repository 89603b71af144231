"""Test that sketch estimates stay within error bounds of exact results computed in Python."""

import math
from collections import Counter
from datetime import timedelta

from logweir.plans import estimates as plans
from logweir.queries import estimates, streams
from logweir.sources.tables import read_table
from logweir.streaming.windows import SlidingEstimates
from tests.support import (
    FileStreamSource,
    Record,
    make_log_entry,
    group_records,
    has_plausible_status,
    has_plausible_time,
    read_log_rows,
    path_of,
    rows,
)


def truncate_to_hour(row: Record):
    return row["ts"].replace(minute=0, second=0, microsecond=0)


def assert_client_count_close(estimate: int, records: list[Record]) -> None:
    exact_count = len({row["remote_addr"] for row in records} - {None})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_quantile_rank_close(
    estimate: float, latencies: list[float], quantile: float
) -> None:
    assert min(latencies) <= estimate <= max(latencies)
    assert sum(latency < estimate for latency in latencies) <= (quantile + 0.01) * len(
        latencies
    )
    assert sum(latency <= estimate for latency in latencies) >= (quantile - 0.01) * len(
        latencies
    )


def assert_sliding_windows_close(actual: list[Record], log_rows: list[Record]) -> None:
    rows_by_minute = group_records(
        log_rows, lambda row: row["received_at"].replace(second=0, microsecond=0)
    )
    offsets = [timedelta(minutes=n) for n in range(5)]
    expected_starts = {
        minute - offset for minute in rows_by_minute for offset in offsets
    }
    assert sorted(row["window_start"] for row in actual) == sorted(expected_starts)
    for window in actual:
        window_rows = [
            row
            for offset in offsets
            for row in rows_by_minute.get(window["window_start"] + offset, [])
        ]
        latencies = [row["response_time"] or 0 for row in window_rows]
        assert window["total_requests"] == len(window_rows)
        assert_client_count_close(window["approx_ips"], window_rows)
        sanitized_latencies = [
            latency if math.isfinite(latency) else 0 for latency in latencies
        ]
        assert_quantile_rank_close(window["approx_p95_rt"], sanitized_latencies, 0.95)


def test_approx_unique_clients_per_hour_day_and_overall(spark, tables):
    log_rows = read_log_rows(tables, "remote_addr", "ts")
    rows_by_period = {
        **group_records(log_rows, lambda row: ("hour", truncate_to_hour(row))),
        **group_records(
            log_rows, lambda row: ("day", truncate_to_hour(row).replace(hour=0))
        ),
        **group_records(log_rows, lambda row: ("all", None)),
    }
    for row in rows(estimates.approx_unique_clients(spark, tables)):
        period_rows = rows_by_period.pop((row["grain"], row["period_start"]))
        assert row["request_count"] == len(period_rows)
        assert_client_count_close(row["approx_ips"], period_rows)
    assert not rows_by_period


def test_approx_rolling_24_hour_clients_per_shard(spark, tables):
    shards = rows(read_table(spark, tables, "path_shards"))

    def get_shard_id(row: Record) -> str | None:
        tokens = (row["request"] or "").split(" ")
        path = tokens[1] if len(tokens) > 2 else "/unknown"
        return min(
            (shard["shard_id"] for shard in shards if path in shard["paths"]),
            default=None,
        )

    log_rows = read_log_rows(tables, "remote_addr", "ts")
    rows_by_shard_hour = group_records(
        log_rows, lambda row: (get_shard_id(row), truncate_to_hour(row))
    )
    actual = rows(estimates.approx_rolling_clients(spark, tables))
    assert Counter((row["shard_id"], row["hour_start"]) for row in actual) == Counter(
        rows_by_shard_hour.keys()
    )
    for row in actual:
        window_keys = [
            (row["shard_id"], row["hour_start"] - timedelta(hours=n)) for n in range(24)
        ]
        window_rows = [
            record for key in window_keys for record in rows_by_shard_hour.get(key, [])
        ]
        assert row["request_count"] == len(window_rows)
        assert_client_count_close(row["approx_ips"], window_rows)


def test_approx_latency_percentiles_per_day_and_status_class(spark, tables):
    def get_group_key(row: Record) -> tuple:
        return row["ts"].date(), (
            f"{row['status'] // 100}xx" if row["status"] >= 200 else None
        )

    valid_rows = filter(
        has_plausible_status, filter(has_plausible_time, read_log_rows(tables, "ts"))
    )
    groups = group_records(valid_rows, get_group_key)
    for row in rows(estimates.approx_latency_percentiles(spark, tables)):
        latencies = [
            r["response_time"]
            for r in groups.pop((row["log_date"], row["status_group"]))
        ]
        assert row["request_count"] == len(latencies)
        assert row["p50_rt"] <= row["p95_rt"] <= row["p99_rt"]
        for percentile in (50, 95, 99):
            assert_quantile_rank_close(
                row[f"p{percentile}_rt"], latencies, percentile / 100
            )
    assert not groups


def test_approx_frequent_paths_per_day(spark, tables):
    actual_by_day = group_records(
        rows(estimates.approx_frequent_paths(spark, tables)), lambda r: r["log_date"]
    )
    for day, day_rows in group_records(
        read_log_rows(tables, "ts"), lambda row: row["ts"].date()
    ).items():
        path_counts, total = Counter(map(path_of, day_rows)), len(day_rows)
        for row in actual_by_day.pop(day, []):
            exact_count = path_counts.pop(row["path"])
            assert row["day_requests"] == total
            assert exact_count >= 0.005 * total
            assert abs(row["approx_count"] - exact_count) <= 0.0025 * total
        assert all(exact_count < 0.01 * total for exact_count in path_counts.values())
    assert not actual_by_day


def test_detects_frequent_path_when_cardinality_exceeds_sketch_capacity(spark):
    path_expr = "CASE WHEN id < 2000 THEN 'frequent' WHEN id < 2990 THEN 'rare' ELSE string(id) END"
    log_df = spark.range(200_000).selectExpr(
        f"'GET /' || {path_expr} AS request", "now() AS ts"
    )
    [actual] = rows(plans.frequent_paths(log_df))
    assert actual["path"] == "/frequent"
    assert abs(actual["approx_count"] - 2_000) <= 500


def test_sliding_estimates_are_within_error_bounds(spark, tables):
    actual = rows(streams.stream_approx_sliding_stats(spark, tables))
    assert_sliding_windows_close(actual, read_log_rows(tables))


def test_sliding_estimates_with_saturated_sketches_across_restart(
    spark, tmp_path, output
):
    row_count = 20_000
    log_rows = [
        make_log_entry(n, n % 120, remote_addr=str(n), response_time=n / 1e3)
        for n in range(row_count)
    ]
    source = FileStreamSource(spark, "access_log", tmp_path)
    SlidingEstimates(spark, output).drain(source.add(log_rows[: row_count // 2]))
    job = SlidingEstimates(spark, output).drain(source.add(log_rows[row_count // 2 :]))
    assert_sliding_windows_close(rows(job.result()), log_rows)
