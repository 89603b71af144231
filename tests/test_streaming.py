"""Tests for streaming job behavior between micro-batches and for side outputs.

The malformed messages are synthetic test data.
"""

import json
import time
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from logweir.functions.times import DAY, HOUR
from logweir.queries import topics
from logweir.sources.tables import stream_table
from logweir.streaming import consumers
from logweir.streaming.chain import StreamingPipeline
from logweir.streaming.cleaning import TopicCleaner
from logweir.streaming.collector import Collector, FileCollector, ShardedCollector
from logweir.streaming.counters import ShardAlerts
from logweir.streaming.dashboard import Dashboard
from logweir.streaming.monitor import LiveTail, Monitor, stream_from_latest
from logweir.streaming.windows import ClosedWindows, TumblingWindows, WindowUpdates
from tests.support import (
    FileStreamSource,
    RecordingKafka,
    timestamp_at,
    make_log_entry,
    make_message,
    path_of,
    make_request_json,
    rows,
    table,
    values,
    write_tables,
)


@pytest.fixture
def log(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, "access_log", tmp_path)


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, "topic_messages", tmp_path)


def test_streaming_a_missing_table_fails(spark, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, output, "access_log")


def test_collector_writes_to_all_sinks_and_flushes_on_stop(spark, log, output):
    broker = RecordingKafka("broker.invalid:9092")
    job = Collector(spark, output, topic="raw", kafka=broker)
    with job.start(log.stream(), interval="1 hour"):
        while not all(query.lastProgress for query in spark.streams.active):
            time.sleep(0.05)
        log.add(
            [
                make_log_entry(1, 1),
                make_log_entry(2, 4, remote_addr=None),
                make_log_entry(3, 5),
                make_log_entry(4, ts=None),
            ]
        )

    assert job.files.result().count() == 4
    assert values(job.windows(), "window_start", "total_requests") == [
        (timestamp_at(0), 2),
        (timestamp_at(5), 1),
    ]
    assert values(broker.sent, "topic", "msg_key") == [
        *[("aggregated", "/shop")] * 2,
        ("raw", ""),
        *[("raw", "192.0.2.1")] * 3,
    ]
    assert not spark.streams.active


def test_file_collector_writes_one_line_per_record(spark, log, tmp_path):
    records = [
        make_log_entry(entry_id, request="GET /a\nb\r HTTP/1.1")
        for entry_id in range(25)
    ]
    FileCollector(spark, str(tmp_path)).drain(log.add(records))
    text = "".join(file.read_text() for file in tmp_path.glob("lines/*.json"))
    assert [json.loads(line)["status"] for line in text.splitlines()] == [200] * 25


def test_sharded_collector_writes_one_partition_per_shard_for_any_id(
    spark, log, tmp_path
):
    shard_ids = ["", "a/b", "caf\xe9", "unassigned"]
    shards = [
        {"shard_id": shard_id, "paths": [f"/{shard_id}"], "worker_id": None}
        for shard_id in shard_ids
    ]
    records = [
        make_log_entry(i, request=f"GET /{name} x")
        for i, name in enumerate([*shard_ids, "else"])
    ]
    job = ShardedCollector(spark, str(tmp_path), table(spark, "path_shards", shards))
    result_rows = rows(job.drain(log.add(records)).result())
    assert {row["shard_id"]: row["line_count"] for row in result_rows} == dict.fromkeys(
        [*shard_ids, None], 1
    )
    assert len(list(tmp_path.glob("lines/route=*"))) == 5


def test_stream_missing_required_column_fails(spark, log, output):
    table(spark, "access_log", [make_log_entry(1)]).drop("received_at").write.parquet(
        log.folder, "append"
    )
    with pytest.raises(StreamingQueryException, match="lacks the column received_at"):
        ClosedWindows(spark, output).drain(log.stream())


def test_restarts_use_no_state_store_compact_batches_and_count_late_record_once(
    spark, log, output
):
    folder_counts = []
    for batch_id in range(50):
        batch = [make_log_entry(batch_id, 2 * HOUR * batch_id)]
        if batch_id == 48:
            batch.append(
                make_log_entry(
                    100, 4 * DAY, ts=timestamp_at(1), remote_addr="192.0.2.2"
                )
            )
        job = TumblingWindows(spark, output).drain(log.add(batch))
        folder_counts.append(len(list(Path(output).glob("*/batch=*"))))

    assert not list(Path(output).glob("checkpoints/*/state"))
    # With compaction, each of the two tables grows by one folder every 16 batches.
    assert folder_counts[49] == folder_counts[33] + 2
    first_window, *other_windows = values(
        job.windows(), "window_start", "total_requests", "unique_ips"
    )
    assert first_window == (timestamp_at(0), 2, 2)
    assert other_windows == [
        (timestamp_at(2 * HOUR * batch_id), 1, 1) for batch_id in range(1, 50)
    ]


def test_cleaner_removes_late_duplicates_without_state_store(spark, topic, output):
    old, new = (
        make_request_json("/a", timestamp=timestamp_at(seconds).isoformat())
        for seconds in (0, 4 * DAY)
    )
    no_timestamp = make_request_json("/untimed")
    late = make_request_json("/late", timestamp=timestamp_at(0).isoformat())
    for batch in ([old, no_timestamp], [new], [old, new, no_timestamp, late]):
        job = TopicCleaner(spark, output).drain(
            topic.add([make_message(0, payload) for payload in batch])
        )
    assert sorted(map(path_of, rows(job.result()))) == ["/a", "/a", "/late", "/untimed"]
    assert not list(Path(output).glob("checkpoints/*/state"))


def test_windows_stay_open_until_deadline_despite_future_event_time(spark, log, output):
    batches = [
        [make_log_entry(1, 0), make_log_entry(2, 0.5, ts=timestamp_at(600))],
        [
            make_log_entry(3, 1.9),
            make_log_entry(4, 2, remote_addr="other"),
            make_log_entry(5, 5),
        ],
        [
            make_log_entry(6, 8.5, ts=timestamp_at(4)),
            make_log_entry(7, 9, ts=timestamp_at(4)),
        ],
    ]
    job = WindowUpdates(spark, output, wait_seconds=4, tick_seconds=2)
    with job.start(log.stream(), "100 milliseconds"):
        for batch in batches:
            log.add(batch)
            job.catch_up()
    columns = (
        "window_start",
        "published_at",
        "is_open",
        "total_requests",
        "unique_ips",
    )
    assert values(job.result(), *columns) == [
        (timestamp_at(0), timestamp_at(2), True, 2, 1),
        (timestamp_at(0), timestamp_at(4), True, 3, 2),
        (timestamp_at(0), timestamp_at(9), False, 4, 2),
        (timestamp_at(5), timestamp_at(6), True, 1, 1),
        (timestamp_at(600), timestamp_at(2), True, 1, 1),
    ]
    assert values(job.set_aside.read(), "entry_id") == [7]


def test_watch_yields_updates_after_each_batch(spark, log, output):
    with TumblingWindows(spark, output).start(log.stream(), "100 milliseconds") as job:
        updates = job.watch(until=Event())
        for i in range(2):
            log.add([make_log_entry(i, 5 * i)])
            assert values(next(updates), "window_start") == [timestamp_at(5 * i)]


def test_window_closes_at_deadline_and_is_never_updated(spark, log, output):
    job = ClosedWindows(spark, output, wait_seconds=10)
    job.drain(
        log.add(
            [
                make_log_entry(1, 0),
                make_log_entry(2, 14.999999, ts=timestamp_at(4)),
                make_log_entry(3, 1, ts=timestamp_at(9_000)),
            ]
        )
    )
    assert rows(job.windows.read()) == []

    job.drain(
        log.add(
            [make_log_entry(4, 15, ts=timestamp_at(4)), make_log_entry(5, 15, ts=None)]
        )
    )
    job.drain(log.add([make_log_entry(6, 2)]))
    assert values(job.windows.read(), "window_start", "total_requests") == [
        (timestamp_at(0), 2)
    ]
    assert values(job.set_aside.read(), "entry_id") == [4, 5, 6]


def test_shard_alert_clears_and_fires_again(spark, log, output):
    shards = [{"shard_id": "A", "paths": ["/shop"], "worker_id": "elm"}]
    job = ShardAlerts(spark, output, table(spark, "path_shards", shards), 300, 2, 0.5)
    alerts = []
    for statuses in ([500, 200], [200], [503]):
        job.drain(log.add([make_log_entry(0, status=status) for status in statuses]))
        alerts.append(
            values(job.alerts.read(), "worker_id", "request_count", "server_errors")
        )
    assert alerts == [[("elm", 2, 1)], [], [("elm", 4, 2)]]


def test_path_can_enter_dashboard_top_ten_in_later_batch(spark, log, output):
    job = Dashboard(spark, output)
    job.drain(
        log.add(
            [make_log_entry(i, i, request=f"GET /{i}", status=None) for i in range(12)]
        )
    )
    job.drain(log.add([make_log_entry(20, 20, request="GET /11")]))
    assert values(job.top_paths.read(), "count", "path") == [
        *[(1, f"/{i}") for i in range(9)],
        (2, "/11"),
    ]
    assert values(job.statuses.read(), "status", "count") == [(0, 12), (200, 1)]


def test_running_pipeline_updates_all_tables_and_publishes_to_kafka(spark, log, output):
    broker = RecordingKafka("broker.invalid:9092")
    job = StreamingPipeline(spark, output, strict_octets=True, kafka=broker)
    with job.start(log.stream(), "100 milliseconds"):
        log.add(
            [
                make_log_entry(1),
                make_log_entry(2),
                make_log_entry(3, status=999),
                make_log_entry(4, remote_addr="999.1.1.1"),
            ]
        )
    assert values(job.windows(), "total_requests") == [4]
    rejected = values(job.quarantine(), "entry_id", "errors")
    assert rejected == [(3, ["Invalid status: 999"]), (4, ["Invalid IP"])]
    assert job.board.records.read().count() == 1
    assert values(job.result(), "status", "request_count") == [(200, 1)]
    assert values(broker.sent, "topic") == ["aggregated", "logs", "logs"]


@pytest.mark.parametrize(
    "job_class", [consumers.EntryDecoder, consumers.Demultiplexer, Monitor]
)
def test_malformed_message_is_quarantined_once_with_raw_value(
    spark, topic, output, job_class
):
    malformed = make_message(2, '{"torn', msg_key="key")
    messages = [
        make_message(1, make_request_json("/a")),
        malformed,
        malformed,
        make_message(3, '{"total_requests": 1}'),
    ]
    assert rows(
        job_class(spark, output).drain(topic.add(messages)).quarantine.read()
    ) == [malformed]


def test_demultiplexer_decodes_each_message_type(spark, topic, output):
    messages = [
        make_message(1, make_request_json("/a")),
        make_message(2, '{"total_requests": 7, "top_path": "/b"}'),
    ]
    job = consumers.Demultiplexer(spark, output).drain(topic.add(messages))
    assert values(job.entries.read(), "request") == ["GET /a HTTP/1.1"]
    assert values(job.window_stats.read(), "total_requests", "top_path") == [(7, "/b")]


def test_invalid_entries_are_quarantined_with_their_errors(spark, topic, output):
    invalid_payload = make_request_json("/a?b", status=99, remote_addr="999.1.1.1")
    job = consumers.EntryValidator(spark, output, strict_octets=True)
    job.drain(
        topic.add(
            [
                make_message(1, make_request_json("/a")),
                make_message(2, invalid_payload),
                make_message(3, "junk"),
            ]
        )
    )
    assert values(job.valid.read(), "msg_offset") == [1]
    assert values(job.quarantine.read(), "msg_value", "errors") == [
        ("junk", ["Not a JSON object"]),
        (invalid_payload, ["Invalid IP", "Invalid path", "Invalid status: 99"]),
    ]


def test_stats_exporter_writes_only_new_messages(spark, topic, output):
    first, second = (make_message(offset, '{"total_requests": 1}') for offset in (1, 2))
    job = (
        consumers.StatsExporter(spark, output)
        .drain(topic.add([first]))
        .drain(topic.stream())
    )
    assert job.window_stats.last_batch() == 0
    job.drain(topic.add([first, second]))
    assert values(job.window_stats.read_batch(1), "msg_offset") == [2]


def test_monitor_requires_window_to_be_multiple_of_slide_interval(spark, output):
    with pytest.raises(ValueError, match="multiple"):
        Monitor(spark, output, window_seconds=25)


def test_live_tail_skips_backlog_and_evicts_by_processing_time(spark, topic, output):
    topic.add([make_message(1, make_request_json("/backlog"))])
    stream_df = stream_from_latest(spark, topic.folder)
    job = LiveTail(spark, output, clock=iter([1_000.0, 1_300.0, 1_301.0]).__next__)
    for offset, path in enumerate(["/a", "/b", "/c"], start=2):
        topic.add([make_message(offset, make_request_json(path))])
        job.drain(stream_df)
    reports = values(job.reports.read(), "total_requests", "top_path")
    assert reports == [(1, "/a"), (2, "/a"), (2, "/b")]


def test_live_tail_replay_skips_backlog_and_evicts_expired_records(spark, tmp_path):
    # The replay has seven batches of 100 seconds each. The first is the backlog.
    path_by_second = {0: "/old", 99: "/old", 110: "/a", 150: "/b", 410: "/b", 699: "/c"}
    messages = [
        make_message(second, make_request_json(path), second)
        for second, path in path_by_second.items()
    ]
    tables_dir = write_tables(spark, tmp_path, {"topic_messages": messages})
    reports_df = topics.live_topic_tail(spark, tables_dir)
    assert values(
        reports_df, "reported_at", "total_requests", "top_path", "top_path_count"
    ) == [
        (timestamp_at(150), 2, "/a", 1),
        (timestamp_at(410), 3, "/b", 2),
        (timestamp_at(699), 2, "/b", 1),
    ]
