"""Tests for batch job output, idempotency and failure recovery.

The truncated log lines are synthetic test data.
"""

import gzip
import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from logweir.functions.times import DAY, HOUR
from logweir.jobs import address_expiry, file_checks, publishing
from logweir.jobs.address_expiry import ExpiringArchive
from logweir.jobs.batch_analysis import analyze_logs
from logweir.jobs.daily_archive import DailyArchive
from logweir.jobs.incremental_load import IncrementalLog
from logweir.jobs.quality_gate import run_quality_gate
from logweir.jobs.window_backfill import backfill_window_stats
from logweir.plans.statuses import status_class_report
from logweir.sources.batch_tables import AppendTable
from logweir.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_log_entry,
    make_message,
    rows,
    table,
    values,
)

TRUNCATED_JSON = '{"remote_addr": "1.1'


def line(address: str = "1.1.1.1", status: int = 200, seconds: float = 0.05) -> str:
    record = {"remote_addr": address, "request": "GET / HTTP/1.1", "status": status}
    return json.dumps(record | {"response_time": seconds})


def read_stored_addresses(directory: str) -> set[str]:
    """Return the addresses in all Parquet files under a directory, including unreferenced files."""
    files = Path(directory).rglob("*.parquet")
    return {
        row.get("remote_addr")
        for file in files
        for row in rows(pq.ParquetFile(file).read())
    }


@pytest.fixture
def incoming(tmp_path) -> Path:
    (input_dir := tmp_path / "incoming").mkdir()
    return input_dir


@pytest.fixture
def log(spark):
    return lambda *records: table(spark, "access_log", records)


def test_analysis_counts_rows_quarantines_bad_lines_and_overwrites_output(
    spark, incoming, output
):
    lines = [
        line(),
        line(),
        line("2.2.2.2", 404, 0.02),
        line(seconds=0.03),
        line(status=999),
        TRUNCATED_JSON,
    ]
    (incoming / "a.jsonl").write_text("\n".join(lines))
    analyze_logs(spark, str(incoming), output)
    result = analyze_logs(spark, str(incoming / "a.jsonl"), output)

    assert (result.rows_loaded, result.duplicates_dropped, result.rows_kept) == (
        5,
        1,
        3,
    )
    assert spark.read.parquet(f"{output}/records").count() == 3
    assert values(result.quarantine, "file_name", "raw_line") == [
        ("a.jsonl", TRUNCATED_JSON)
    ]
    expected = [
        {"status": 200, "avg_rt": 0.04, "min_rt": 0.03, "max_rt": 0.05, "count": 2},
        {"status": 404, "avg_rt": 0.02, "min_rt": 0.02, "max_rt": 0.02, "count": 1},
    ]
    assert_same_rows(result.by_status, expected)


def test_analysis_fails_on_missing_input_before_writing(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        analyze_logs(spark, str(tmp_path / "missing"), output)
    assert not Path(output).exists()


def test_import_quarantines_malformed_lines(spark, output):
    lines = [
        {"line_id": n, "file_name": "a", "raw_line": x}
        for n, x in enumerate([line(), TRUNCATED_JSON])
    ]
    assert (
        file_checks.import_lines(table(spark, "log_lines", lines), output).count() == 1
    )
    quarantine_df = spark.read.parquet(f"{output}/lines/destination=quarantine")
    assert rows(quarantine_df.select(*lines[1])) == lines[1:]


def test_reconcile_reports_which_source_is_missing_each_record(spark, output):
    file_lines = [
        {"line_id": 0, "file_name": "a", "raw_line": line(x)} for x in ("both", "filed")
    ]
    topic_messages = [make_message(0, line(x)) for x in ("both", "sent")]
    file_checks.reconcile(
        table(spark, "log_lines", file_lines),
        table(spark, "topic_messages", topic_messages),
        output,
    )
    missing = values(
        spark.read.parquet(f"{output}/missing"), "remote_addr", "missing_from"
    )
    assert missing == [("filed", "topic"), ("sent", "files")]


def test_incremental_load_skips_loaded_files_and_recovers_from_crash(
    spark, incoming, output, monkeypatch
):
    loader = IncrementalLog(spark, output)
    original_write = AppendTable.write
    (incoming / "b.jsonl.gz").write_bytes(gzip.compress(line().encode()))
    assert loader.load_new_files(str(incoming)) == 1

    def fail_on_manifest_write(target_table: AppendTable, *args) -> None:
        if target_table.path.endswith("loaded_files"):
            raise OSError("made-up failure")
        original_write(target_table, *args)

    # Corrupt the loaded gzip file so that any attempt to reread it fails.
    (incoming / "b.jsonl.gz").write_bytes(
        b"x" * (incoming / "b.jsonl.gz").stat().st_size
    )
    (incoming / "a.jsonl").write_text(f"{line()}\n{TRUNCATED_JSON}")
    (incoming / "c.jsonl").write_text(line("3.3.3.3"))
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "write", fail_on_manifest_write)
        with pytest.raises(OSError, match="made-up failure"):
            loader.load_new_files(str(incoming))
    assert values(loader.records(), "copies") == [1]

    assert loader.load_new_files(str(incoming), files_per_load=1) == 2
    assert loader.load_new_files(str(incoming)) == 0
    assert values(loader.records(), "copies", "first_file") == [
        (1, "c.jsonl"),
        (2, "a.jsonl"),
    ]
    assert values(loader.quarantine(), "file_name", "raw_line") == [
        ("a.jsonl", TRUNCATED_JSON)
    ]
    assert values(loader.loaded_files(), "file_name") == [
        "a.jsonl",
        "b.jsonl.gz",
        "c.jsonl",
    ]


def test_incremental_load_handles_nested_same_name_and_appended_files(
    spark, incoming, output
):
    names = ["h1/logs.jsonl", "h2/deep [1]/logs.jsonl", "logs.jsonl"]
    loader = IncrementalLog(spark, output)
    for name in names:
        (incoming / name).parent.mkdir(parents=True, exist_ok=True)
        (incoming / name).write_text(f"{line()}\n")
        assert loader.load_new_files(str(incoming)) == 1
    (incoming / names[0]).write_text(f"{line()}\n{line()}\n{line('2.2.2.2')}\n")
    assert loader.load_new_files(str(incoming)) == 1
    assert values(loader.records(), "copies", "first_file") == [
        (1, names[0]),
        (4, names[0]),
    ]
    assert values(loader.loaded_files(), "file_name", "lines") == list(
        zip(names, [3, 1, 1])
    )

    (incoming / "empty.jsonl.gz").write_bytes(gzip.compress(b""))
    assert [loader.load_new_files(str(incoming)) for _ in range(2)] == [1, 0]
    (incoming / names[0]).write_text(line())
    with pytest.raises(ValueError, match="h1/logs.jsonl is shorter"):
        loader.load_new_files(str(incoming))


def test_published_windows_have_arrow_compatible_types(log, output):
    publishing.publish_windows(log(make_log_entry(1)), output)
    schema = pq.read_table(f"{output}/windows").schema
    assert schema.field("window_end").type.unit == "us"
    assert schema.field("unique_ips").type == "int64"


def test_quality_gate_writes_each_row_once_and_masks_valid_addresses(log, output):
    log_df = log(
        make_log_entry(1),
        make_log_entry(2, remote_addr="999.1.1.1"),
        make_log_entry(3, status=7),
    )
    assert values(run_quality_gate(log_df, output).valid, "entry_id") == [1, 2]

    strict_result = run_quality_gate(log_df, output, strict_octets=True)
    assert values(strict_result.valid, "entry_id", "masked_addr") == [(1, "192.0.0.0")]
    assert values(strict_result.quarantine, "entry_id") == [2, 3]
    assert read_stored_addresses(f"{output}/checked/destination=valid") == {None}
    assert dict(values(strict_result.error_counts, "error_kind", "failed_rows")) == {
        "Invalid IP": 1,
        "Invalid path": 0,
        "Invalid status": 1,
        "Invalid response time": 0,
    }


def test_anonymized_log_contains_no_raw_addresses(log, output):
    publishing.publish_anonymized_log(log(make_log_entry(1)), output)
    assert read_stored_addresses(output) == {None}


def test_clean_log_is_queryable_in_sql_with_microsecond_timestamps(spark, log, output):
    publishing.publish_clean_log(
        log(make_log_entry(1), make_log_entry(2), make_log_entry(3, ts=None)),
        output,
        "offered",
    )
    assert spark.sql("SELECT * FROM offered").count() == 1
    assert pq.read_table(f"{output}/records").schema.field("ts").type.unit == "us"


def test_spark_sql_on_clean_log_matches_status_class_report(
    spark, awkward_tables, output
):
    clean_df = publishing.publish_clean_log(
        read_table(spark, awkward_tables, "access_log"), output
    )
    query = """
        SELECT
            IF(status >= 200, concat(status div 100, 'xx'), NULL) AS status_group,
            count(*) AS request_count,
            avg(response_time) AS avg_response_time,
            percentile_cont(0.5) WITHIN GROUP (ORDER BY response_time) AS median_rt,
            count(DISTINCT remote_addr) AS unique_ips
        FROM clean_logs
        GROUP BY status_group
    """
    assert_same_rows(status_class_report(clean_df), spark.sql(query))


def test_rebuild_day_leaves_other_partitions_unchanged(spark, log, output):
    def list_first_day_files() -> set[Path]:
        return set(Path(archive.path, "log_date=2025-03-29").iterdir())

    archive = DailyArchive(spark, output)
    archive.write(log(make_log_entry(1, DAY - 1), make_log_entry(2, DAY)))
    files_before = list_first_day_files()
    archive.rebuild_day(
        log(make_log_entry(3, 0), make_log_entry(4, DAY), make_log_entry(5, DAY + 1)),
        date(2025, 3, 30),
    )
    assert list_first_day_files() == files_before
    assert values(archive.read(), "ts") == [
        timestamp_at(DAY - 1),
        timestamp_at(DAY),
        timestamp_at(DAY + 1),
    ]

    archive.rebuild_day(log(), date(2025, 3, 30))
    assert values(archive.read(), "ts") == [
        timestamp_at(DAY - 1),
        timestamp_at(DAY),
        timestamp_at(DAY + 1),
    ]


@pytest.fixture
def aging_archive(spark, log, output) -> ExpiringArchive:
    hour_by_address = {"1.1.1.1": 0, "2.2.2.2": 29, "3.3.3.3": 30, "4.4.4.4": 78}
    archive = ExpiringArchive(spark, output)
    archive.add(
        log(
            *[
                make_log_entry(h, h * HOUR, remote_addr=address)
                for address, h in hour_by_address.items()
            ]
        )
    )
    return archive


def test_expiry_masks_expired_addresses_in_all_files_and_is_idempotent(
    aging_archive, output
):
    aging_archive.expire_addresses()
    assert read_stored_addresses(output) == {"1.1.0.0", "2.2.0.0", "3.3.3.3", "4.4.4.4"}
    files = set(Path(output).rglob("*.parquet"))
    aging_archive.expire_addresses()
    assert set(Path(output).rglob("*.parquet")) == files


def test_expiry_recovers_from_failed_partition_swap_without_data_loss(
    aging_archive, output, monkeypatch
):
    def delete_partition_and_fail(*_) -> None:
        shutil.rmtree(f"{aging_archive.path}/received_date=2025-03-30")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(address_expiry, "replace_partitions", delete_partition_and_fail)
        with pytest.raises(OSError, match="made-up failure"):
            aging_archive.expire_addresses()
    aging_archive.expire_addresses()
    addresses = values(aging_archive.read(), "remote_addr")
    assert addresses == ["1.1.0.0", "2.2.0.0", "3.3.3.3", "4.4.4.4"]
    assert read_stored_addresses(output) == set(addresses)


def test_backfill_overwrites_only_windows_overlapping_period(log, output):
    backfill_window_stats(
        log(make_log_entry(1, 0), make_log_entry(2, 60), make_log_entry(3, 2 * HOUR)),
        output,
        [60, HOUR],
    )
    corrected_df = log(
        *[
            make_log_entry(n, seconds)
            for n, seconds in enumerate([0, 1, 60, 119, 2 * HOUR + 1])
        ]
    )
    windows_df = backfill_window_stats(
        corrected_df, output, [60, HOUR], period=(timestamp_at(70), timestamp_at(80))
    )
    assert values(windows_df, "window_seconds", "window_start", "total_requests") == [
        (60, timestamp_at(0), 1),
        (60, timestamp_at(60), 2),
        (60, timestamp_at(2 * HOUR), 1),
        (HOUR, timestamp_at(0), 4),
        (HOUR, timestamp_at(2 * HOUR), 1),
    ]
