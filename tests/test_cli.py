"""Tests for the CLI, run in-process with the test SparkSession."""

import inspect
import os
import signal
from threading import Timer

import pytest

from logweir import cli, commands
from logweir.schemas import RECORD_SCHEMA
from logweir.streaming.collector import Collector, FileCollector
from tests.support import (
    FileStreamSource,
    timestamp_at,
    make_log_entry,
    make_message,
    make_request_json,
    values,
)

STREAM_JOBS = {
    name: job for jobs in commands.STREAM_JOBS.values() for name, job in jobs.items()
}


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def log(spark, tmp_path) -> str:
    source = FileStreamSource(spark, "access_log", tmp_path)
    source.add(
        [
            make_log_entry(1, 0),
            make_log_entry(2, 59, remote_addr="999.1.1.1"),
            make_log_entry(3, 7_200),
        ]
    )
    return source.folder


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_cli_exposes_all_streaming_job_parameters(run, capsys, name):
    with pytest.raises(SystemExit):
        run(name, "--help")
    usage = capsys.readouterr().out
    job_params = set(inspect.signature(STREAM_JOBS[name]).parameters) - {
        "spark",
        "kafka",
        "clock",
    }
    assert all(param.replace("_", "-") in usage for param in job_params)


def test_log_files_are_profiled_loaded_analyzed_and_queried(run, tmp_path, output):
    log_file = tmp_path / "logs.jsonl"
    log_file.write_text(
        '{"remote_addr": "a", "request": "b", "status": 404, "response_time": 1}\n' * 2
    )
    assert "null_count" in run("profile", log_file)
    assert "Loaded 1 new or grown files" in run(
        "load", log_file, f"{output}/incremental"
    )
    assert "Loaded 2 rows, dropped 1 duplicates, kept 1 rows" in run(
        "analyze", log_file, output
    )
    assert "405" in run("sql", f"{output}/records", "SELECT max(status) + 1 FROM logs")


def test_batch_commands_write_output_tables(spark, run, log, output):
    def read_output_column(table_name: str, column: str) -> list:
        return values(spark.read.parquet(f"{output}/{table_name}"), column)

    run("validate", log, output, "--strict-octets")
    run("anonymize", log, output)
    run("archive", log, output, "--day", "2025-03-29")
    run("expire", output, "--add-from", log, "--keep-hours", 1)
    run(
        "backfill",
        log,
        output,
        "--sizes",
        60,
        "--period",
        "2025-03-29",
        "2025-03-29T01:00",
    )
    assert read_output_column("checked/destination=quarantine", "entry_id") == [2]
    assert read_output_column("anonymized", "entry_id") == [1, 2, 3]
    assert read_output_column("records", "ts") == [
        timestamp_at(0),
        timestamp_at(59),
        timestamp_at(7_200),
    ]
    assert read_output_column("rows", "remote_addr") == [
        "192.0.0.0",
        "192.0.2.1",
        "999.1.0.0",
    ]
    assert read_output_column("window_stats", "total_requests") == [2]


def test_arrival_columns_are_required_only_by_commands_that_use_them(
    spark, run, log, output
):
    spark.read.parquet(log).select(*RECORD_SCHEMA).write.parquet(
        records_path := f"{output}/bare"
    )
    run("backfill", records_path, output)
    with pytest.raises(ValueError, match="entry_id, collector, received_at"):
        run("expire", output, "--add-from", records_path)


def test_ingested_files_can_be_compacted_and_read_by_downstream_jobs(
    spark, run, tmp_path, output
):
    timestamps = [timestamp_at(seconds).isoformat() for seconds in (0, 1, 90_000)]
    (log_file := tmp_path / "logs.jsonl").write_text(
        "\n".join(make_request_json("/a", timestamp=ts) for ts in timestamps)
    )
    run("ingest", output, "--log-files", log_file, "--once")
    run("collect", f"{output}/access_log", f"{output}/collector", "--once")
    assert values(
        Collector(spark, f"{output}/collector").windows(), "total_requests"
    ) == [1, 2]

    assert "log_date=2025-03-29" in run("compact", f"{output}/access_log")
    run("anonymize", f"{output}/access_log", output)
    assert spark.read.parquet(f"{output}/anonymized").count() == 3


def test_runs_query_by_name(spark, run, typical_tables, output):
    assert "request_count" in run(
        "query", "top_paths", typical_tables, "--save-to", output
    )
    assert spark.read.parquet(f"{output}/top_paths").count() == 10


def test_streaming_jobs_apply_cli_options(
    spark, run, log, awkward_tables, tmp_path, output
):
    run("collect", log, f"{output}/a", "--once", "--window-seconds", 60)
    assert values(Collector(spark, f"{output}/a").windows(), "total_requests") == [1, 2]

    run(
        "collect-shards",
        log,
        f"{output}/b",
        f"{awkward_tables}/path_shards.parquet",
        "--once",
    )
    assert values(spark.read.json(f"{output}/b/lines"), "route") == ["unassigned"] * 3

    topic_source = FileStreamSource(spark, "topic_messages", tmp_path)
    topic_source.add([make_message(1, "{}"), make_message(2, "{}", topic="raw")])
    run("decode", topic_source.folder, f"{output}/c", "--once", "--topic", "raw")
    assert values(spark.read.parquet(f"{output}/c/entries"), "msg_offset") == [2]


def test_sigterm_flushes_and_stops_job(spark, run, log, output):
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    signal.signal(
        signal.SIGTERM, lambda *_: pytest.fail("The job did not handle the signal.")
    )
    Timer(3, os.kill, [os.getpid(), signal.SIGTERM]).start()
    try:
        run("collect-files", log, output, "--interval", "1 hour")
    finally:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)
    assert FileCollector(spark, output).result().count() == 3
    assert not spark.streams.active


def test_kafka_source_requires_broker(run, output):
    with pytest.raises(ValueError, match="No Kafka broker"):
        run("monitor", "kafka", output)
