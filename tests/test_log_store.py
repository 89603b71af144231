"""Tests that log compaction keeps every row exactly once despite failures and concurrent appends."""

import math
from collections import Counter

import pytest

from logweir.functions.times import DAY, HOUR
from logweir.jobs.log_store import LogStore
from logweir.queries import files
from logweir.schemas import TABLE_SCHEMAS
from logweir.sources import folders
from logweir.sources.batch_tables import AppendTable
from logweir.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_log_entry,
    group_records,
    rows,
    table,
    values,
)


@pytest.fixture
def store(spark, output) -> LogStore:
    """Return a log store with ten hourly records on each of three days."""
    store = LogStore(spark, f"{output} with a space")
    hours = [24 * day + hour for day in range(3) for hour in range(10)]
    store.append(
        table(
            spark, "access_log", [make_log_entry(hour, hour * HOUR) for hour in hours]
        )
    )
    return store


def count_rows_per_file_by_day(df) -> list[Counter]:
    rows_by_day = group_records(rows(df), lambda row: row["log_date"])
    return [
        Counter(row["stored_file"] for row in rows_by_day[day])
        for day in sorted(rows_by_day)
    ]


def test_compaction_preserves_all_rows(spark, tables):
    compacted_df = files.log_file_compaction(spark, tables)
    assert_same_rows(
        compacted_df.select(*TABLE_SCHEMAS["access_log"]),
        read_table(spark, tables, "access_log"),
    )
    assert all(
        len(file_counts) == 1
        for file_counts in count_rows_per_file_by_day(compacted_df)[:-1]
    )


def test_compaction_merges_files_of_completed_days_and_is_idempotent(store, tmp_path):
    before = count_rows_per_file_by_day(store.read())
    assert store.compact(rows_per_file=4, max_rows_per_file=8) == 20
    *completed_days, current_day = after = count_rows_per_file_by_day(store.read())
    assert all(
        len(day) <= math.ceil(10 / 4) and max(day.values()) <= 8
        for day in completed_days
    )
    assert current_day == before[-1]
    assert len(list(tmp_path.rglob("log_date=*/**/*.parquet"))) == sum(map(len, after))

    assert store.compact(rows_per_file=4, max_rows_per_file=8) == 0
    assert count_rows_per_file_by_day(store.read()) == after


def test_compaction_loses_no_rows_on_failure_or_concurrent_append(
    spark, store, monkeypatch
):
    expected = values(store.read(), "entry_id")
    original_write = AppendTable.write

    def fail(*_) -> None:
        raise OSError("made-up failure")

    def append_late_row_then_write(*args) -> None:
        store.append(table(spark, "access_log", [make_log_entry(99, DAY)]))
        original_write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "write", append_late_row_then_write)
        store.compact()
        patch.setattr(AppendTable, "write", fail)
        with pytest.raises(OSError, match="made-up failure"):
            store.compact()
    assert values(store.read(), "entry_id") == [*expected, 99]
    assert store.compact() == 2
    assert values(store.read(), "entry_id") == [*expected, 99]
    assert list(map(len, count_rows_per_file_by_day(store.read()))) == [1, 1, 10]


def test_files_owned_by_another_process_are_marked_replaced_but_not_deleted(
    store, monkeypatch
):
    monkeypatch.setattr(folders, "is_own", lambda path: False)
    store.compact()
    assert (store.read().count(), store.replaced_files().count()) == (30, 20)
