"""Tests for per-collector window replay, including windows that span slice boundaries."""

from random import Random

import pytest

from logweir.plans import windows
from logweir.sources.workspace import checkpoint
from tests.support import (
    Record,
    assert_same_rows,
    timestamp_at,
    make_log_entry,
    group_records,
    get_physical_plan,
    table,
    values,
)


@pytest.fixture(autouse=True)
def split_even_small_slices(monkeypatch) -> None:
    monkeypatch.setattr("logweir.operators.ordered._LEAST_SPLIT_ROWS", 2, raising=False)


def compute_windows_brute_force(records: list[Record]) -> list[Record]:
    """Compute the expected windows by brute force. Records must include `second` and `path`."""
    open_window_starts, windowed_rows = {}, []
    for row in sorted(
        records,
        key=lambda row: (row["received_at"] or timestamp_at(-1), row["entry_id"]),
    ):
        if row["ts"] is not None:
            event_window_start = row["second"] // 5 * 5
            start = open_window_starts[row["collector"]] = max(
                event_window_start,
                open_window_starts.get(row["collector"], event_window_start),
            )
            windowed_rows.append(
                row | {"start": start, "is_late": event_window_start < start}
            )
    result = []
    for key, rows in group_records(
        windowed_rows, lambda row: (row["collector"], row["start"])
    ).items():
        paths = sorted(row["path"] for row in rows)
        result.append(
            {
                "collector": key[0],
                "window_start": timestamp_at(key[1]),
                "total_requests": len(rows),
                "late_requests": sum(row["is_late"] for row in rows),
                "avg_response_time": sum(row["response_time"] or 0.0 for row in rows)
                / len(rows),
                "unique_ips": len({row["remote_addr"] or "" for row in rows}),
                "top_path": max(paths, key=paths.count),
            }
        )
    return result


@pytest.mark.parametrize("count", [0, 1, 12, 900])
def test_windows_match_brute_force_with_nulls_duplicates_and_skew(spark, count):
    rng, records = Random(count), []
    for entry_id in range(count):
        arrival_second = rng.choice([40, rng.randrange(120)])
        event_second = arrival_second - rng.choice([0, 0, 0, 7, 60])
        path = rng.choice(["/a", "/b", "", "/unknown", f"/{entry_id}"])
        fields = {
            "collector": rng.choice(["east"] * 6 + ["west", None]),
            "received_at": rng.choice(
                [timestamp_at(arrival_second)] * 9
                + [timestamp_at(arrival_second) if event_second > 9 else None]
            ),
            "ts": rng.choice([timestamp_at(event_second)] * 9 + [None]),
            "request": None if path == "/unknown" else f"GET {path} HTTP/1.1",
            # These synthetic addresses let a client address collide with a path value.
            "remote_addr": rng.choice([None, "", "/a", f"192.0.2.{rng.randrange(30)}"]),
            "response_time": rng.choice([None, rng.random()]),
        }
        records += [
            make_log_entry(entry_id, second=event_second, path=path, **fields)
        ] * rng.choice([1, 1, 2])
    result_df = windows.collector_window_replay(table(spark, "access_log", records))
    assert_same_rows(result_df, compute_windows_brute_force(records))


def test_only_windows_at_slice_boundaries_are_reshuffled(spark, monkeypatch):
    plans, checkpointed_dfs = [], []

    def capture_checkpoint(df):
        plans.append(get_physical_plan(df))
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(windows, "checkpoint", capture_checkpoint, raising=False)
    log_df = table(
        spark, "access_log", [make_log_entry(second, second) for second in range(2_000)]
    )
    result_df = windows.collector_window_replay(log_df)

    # A single Generate node explodes the facets. Operators above it in the plan run after it.
    (aggregation_plan,) = [
        plan for plan in [*plans, get_physical_plan(result_df)] if "Generate" in plan
    ]
    assert "Exchange" not in aggregation_plan.partition("Generate")[0]
    boundary_windows = set(values(checkpointed_dfs[0].filter("is_cut"), "window_start"))
    assert (
        0
        < len(boundary_windows)
        <= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert values(result_df, "total_requests", "unique_ips") == [(5, 1)] * 400
