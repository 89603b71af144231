"""Tests that streaming results are unaffected by batch boundaries, restarts and failures.

Each job receives the edge-case tables in three batches and is restarted for each one. The second
batch is replayed to simulate a crash between writing a batch and committing it.
"""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from logweir.commands import STREAM_JOBS
from logweir.queries.catalog import sql_statements
from logweir.schemas import TABLE_SCHEMAS, to_ddl
from logweir.sources.batch_tables import AppendTable
from logweir.sources.tables import read_table
from logweir.streaming import collector, consumers, counters
from logweir.streaming.chain import StreamingPipeline
from logweir.streaming.cleaning import TopicCleaner
from logweir.streaming.dashboard import Dashboard
from logweir.streaming.monitor import Monitor
from logweir.streaming.reports import ReportMerger
from logweir.streaming.runtime import StreamJob
from logweir.streaming.windows import ClosedWindows, WindowUpdates
from tests import awkward
from tests.support import (
    FileStreamSource,
    Record,
    assert_same_rows,
    make_log_entry,
    delete_batch_commits,
    run_sql,
)

# Job classes, keyed by the name of the SQL statement that gives their expected result.
JOBS = {
    "stream_collector": collector.Collector,
    "stream_jsonl_sink": collector.FileCollector,
    "sharded_collection": collector.ShardedCollector,
    "dashboard_tables": Dashboard,
    "collect_to_dashboard": StreamingPipeline,
    "stream_closed_windows": ClosedWindows,
    "stream_partial_window_updates": WindowUpdates,
    "stream_path_counts": counters.PathCounter,
    "stream_client_registry": counters.ClientRegistry,
    "stream_shard_alerts": counters.ShardAlerts,
    "stream_monitor": Monitor,
    "stream_clean_log": TopicCleaner,
    "stream_status_counts": consumers.StatusCounter,
    "stream_quality_gate": consumers.EntryValidator,
    "topic_demux": consumers.Demultiplexer,
    "topic_entry_decode": consumers.EntryDecoder,
    "window_stats_export": consumers.StatsExporter,
    "stream_window_upsert": ReportMerger,
}
SOURCE_BY_JOB = {
    job: source for source, jobs in STREAM_JOBS.items() for job in jobs.values()
}
SHARDED_JOBS = (collector.ShardedCollector, counters.ShardAlerts)


def split_input_into_batches(job_class: type[StreamJob]) -> list[list[Record]]:
    records = awkward.generate_tables()[SOURCE_BY_JOB[job_class]]
    Random(6).shuffle(records)
    if issubclass(job_class, ClosedWindows):
        records.sort(key=lambda row: row["received_at"])
    batch_size = len(records) // 3 + 1
    return [
        records[start : start + batch_size]
        for start in range(0, len(records), batch_size)
    ]


def assert_matches_sql(job: StreamJob, query_name: str, tables_dir: str) -> None:
    expected = run_sql(sql_statements()[query_name], tables_dir)
    assert_same_rows(job.result().select(*expected.column_names), expected)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_restarts_and_batch_replay(
    spark, awkward_tables, tmp_path, output, name
):
    job_class = JOBS[name]
    shards_df = read_table(spark, awkward_tables, "path_shards")
    job_args = [shards_df] if job_class in SHARDED_JOBS else []
    source = FileStreamSource(spark, SOURCE_BY_JOB[job_class], tmp_path)
    for batch_id, batch in enumerate(split_input_into_batches(job_class)):
        job = job_class(spark, output, *job_args).drain(source.add(batch))
        if batch_id == 1:
            delete_batch_commits(output, batch_id)
    assert_matches_sql(job, name, awkward_tables)


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_closed_windows_are_independent_of_batch_size_for_unordered_backlog(
    spark, awkward_tables, tmp_path, output, files_per_batch
):
    source = FileStreamSource(spark, "access_log", tmp_path)
    for file_index in range(5):
        source.add(awkward.generate_tables()["access_log"][file_index::5])
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS["access_log"]))
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        source.folder
    )
    job = ClosedWindows(spark, output).drain(stream_df)
    assert job.set_aside.last_batch() + 1 == 5 // files_per_batch
    assert_matches_sql(job, "stream_closed_windows", awkward_tables)


def test_closed_windows_are_published_exactly_once_after_publish_failure(
    spark, awkward_tables, tmp_path, output, monkeypatch
):
    def fail_publish(*_) -> None:
        raise OSError("made-up failure")

    first, second, third = split_input_into_batches(ClosedWindows)
    source = FileStreamSource(spark, "access_log", tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(ClosedWindows, "_publish", fail_publish)
        with pytest.raises(OSError, match="made-up failure"):
            ClosedWindows(spark, output).drain(source.add(first))
    job = ClosedWindows(spark, output).drain(source.add(second + third))
    assert_matches_sql(job, "stream_closed_windows", awkward_tables)


def test_job_restarts_after_incomplete_first_offset_write(spark, tmp_path, output):
    offsets_dir = Path(output, "checkpoints", "lines", "offsets")
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    stream_df = FileStreamSource(spark, "access_log", tmp_path).add([make_log_entry(1)])
    job = collector.FileCollector(spark, output).drain(stream_df)
    assert job.result().count() == 1


@pytest.mark.parametrize(
    ("name", "failing_table"),
    [
        ("dashboard_tables", "headline"),
        ("stream_closed_windows", "latest_arrival"),
        ("stream_status_counts", "delivered"),
    ],
)
def test_partially_written_batch_is_reprocessed_on_restart(
    spark, awkward_tables, tmp_path, output, monkeypatch, name, failing_table
):
    job_class = JOBS[name]
    original_write = AppendTable.write

    def write_or_fail(table: AppendTable, *args) -> None:
        if table.path.endswith(failing_table):
            raise OSError("made-up failure")
        original_write(table, *args)

    first, second, third = split_input_into_batches(job_class)
    source = FileStreamSource(spark, SOURCE_BY_JOB[job_class], tmp_path)
    job_class(spark, output).drain(source.add(first))
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "write", write_or_fail)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job_class(spark, output).drain(source.add(second + third))
    job = job_class(spark, output).drain(source.stream())
    assert_matches_sql(job, name, awkward_tables)
