"""Tests for ingesting JSON Lines files and topic messages into the access log and dashboard.

The partially written lines and undecodable messages are synthetic test data.
"""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from logweir.queries import files
from logweir.queries.catalog import with_views
from logweir.session import settings
from logweir.sources.batch_tables import HandoffTable
from logweir.streaming.intake import DashboardFeed, Intake
from tests.support import (
    BASE_TIME,
    FileStreamSource,
    RecordingKafka,
    assert_same_rows,
    timestamp_at,
    delete_batch_commits,
    make_message,
    make_request_json,
    run_sql,
    values,
)

EPOCH = timestamp_at(-BASE_TIME.timestamp())


@pytest.fixture
def logs(tmp_path) -> Path:
    (host_dir := tmp_path / "logs" / "host").mkdir(parents=True)
    return host_dir.parent


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, "topic_messages", tmp_path)


def make_timestamped_request(seconds: float, path: str = "/a", **overrides) -> str:
    return make_request_json(
        path, timestamp=timestamp_at(seconds).isoformat(), **overrides
    )


def append(path: Path, text: str) -> None:
    with path.open("a") as f:
        f.write(text)


def test_ingested_rows_match_reference_sql_and_have_unique_ids(spark, tables):
    ingested_df = files.raw_log_ingest(spark, tables)
    expected = run_sql(with_views("SELECT * FROM ingested_records"), tables)
    assert_same_rows(ingested_df.drop("entry_id"), expected)
    assert len(set(values(ingested_df, "entry_id"))) == len(expected)


def test_ingests_exactly_once_with_stable_ids_across_appends_and_batch_replay(
    spark, logs, topic, output
):
    append(
        logs / "a.jsonl",
        f"{make_request_json('/untimed')}\n{make_timestamped_request(9)}\n\n{make_timestamped_request(3)[:20]}",
    )
    first_message = make_message(7, make_timestamped_request(1), 2, partition_no=4)
    job = Intake(spark, output, str(logs)).drain(
        topic.add([first_message, make_message(8, "junk")])
    )
    initial_rows = values(job.result(), "collector", "source_offset", "entry_id")
    delete_batch_commits(output, 0)

    append(
        logs / "a.jsonl",
        f"{make_timestamped_request(3)[20:]}\n{make_timestamped_request(12)}\n",
    )
    append(logs / "host" / "a.jsonl", make_timestamped_request(5))
    job = Intake(spark, output, str(logs)).drain(
        topic.add([first_message, make_message(9, make_timestamped_request(1), 6)])
    )

    assert values(
        job.result(), "source", "collector", "source_offset", "received_at"
    ) == [
        ("file", "a.jsonl", 1, EPOCH),
        ("file", "a.jsonl", 2, timestamp_at(9)),
        ("file", "a.jsonl", 4, timestamp_at(9)),
        ("file", "a.jsonl", 5, timestamp_at(12)),
        ("file", "host/a.jsonl", 1, timestamp_at(5)),
        ("topic", "logs/0", 9, timestamp_at(6)),
        ("topic", "logs/4", 7, timestamp_at(2)),
    ]
    assert set(initial_rows) < set(
        values(job.result(), "collector", "source_offset", "entry_id")
    )
    assert len(set(values(job.result(), "entry_id"))) == 7
    assert values(job.undecodable(), "raw_text") == [
        "",
        "junk",
        make_timestamped_request(3)[:20],
    ]


def test_line_numbers_are_sequential_across_file_splits_and_appends(
    spark, logs, output
):
    event_seconds = [(7 * i) % 40 + i for i in range(60)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        for chunk in (event_seconds[:33], event_seconds[33:]):
            append(
                logs / "a.jsonl",
                "".join(f"{make_timestamped_request(seconds)}\n" for seconds in chunk),
            )
            job = Intake(spark, output, str(logs)).drain(None)
    assert values(job.result(), "source_offset", "ts", "received_at") == [
        (
            line_number,
            timestamp_at(seconds),
            timestamp_at(max(event_seconds[:line_number])),
        )
        for line_number, seconds in enumerate(event_seconds, 1)
    ]


def test_load_is_retried_after_write_failure(spark, logs, output, monkeypatch):
    def raise_write_error(*_) -> None:
        raise OSError("made-up failure")

    append(logs / "a.jsonl", f"{make_timestamped_request(1)}\n")
    with monkeypatch.context() as patch:
        patch.setattr(HandoffTable, "_save", raise_write_error)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            Intake(spark, output, str(logs)).drain(None)
    append(logs / "a.jsonl", f"{make_timestamped_request(2)}\n")
    assert values(Intake(spark, output, str(logs)).drain(None).result(), "ts") == [
        timestamp_at(1),
        timestamp_at(2),
    ]


def test_missing_input_fails_before_writing_output(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Intake(spark, output, str(tmp_path / "missing")).drain(None)
    with pytest.raises(ValueError, match="log files"):
        Intake(spark, output).drain(None)
    assert not Path(output).exists()


def test_running_dashboard_merges_and_deduplicates_file_and_topic_records(
    spark, logs, topic, output
):
    kafka = RecordingKafka("broker.invalid:9092")
    shared_record = make_timestamped_request(1, "/both")
    file_record = make_timestamped_request(2, "/filed")
    topic_record = make_timestamped_request(3, "/both", status=404)
    append(
        logs / "a.jsonl",
        f"{shared_record}\n{make_timestamped_request(4, remote_addr='999.1.1.1')}\n",
    )
    job = DashboardFeed(spark, output, str(logs), strict_octets=True, kafka=kafka)
    with job.start(topic.stream(), "500 milliseconds"):
        job.catch_up()
        assert values(job.figures(), "total_requests") == [1]
        append(logs / "a.jsonl", f"{file_record}\n")
        topic.add([make_message(1, shared_record), make_message(2, topic_record)])

    assert values(job.result(), "panel", "label", "request_count") == [
        ("path", "/both", 2),
        ("path", "/filed", 1),
        ("status", "200", 2),
        ("status", "404", 1),
    ]
    assert values(job.dashboard.result(), "total_requests", "unique_paths") == [(3, 2)]
    assert values(job.quarantine.read(), "source_offset", "errors") == [
        (2, ["Invalid IP"])
    ]
    assert values(kafka.sent, "topic") == ["logs-clean"] * 3


def test_batch_replay_is_idempotent_in_every_stage(spark, topic, output):
    DashboardFeed(spark, output).drain(
        topic.add([make_message(1, make_timestamped_request(1))])
    )
    delete_batch_commits(output, 0)
    job = DashboardFeed(spark, output).drain(
        topic.add([make_message(2, make_timestamped_request(2))])
    )
    assert values(job.result(), "label", "request_count") == [("/a", 2), ("200", 2)]
