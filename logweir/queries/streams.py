"""Queries that run the record and report streaming jobs against the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.replay import replayed
from logweir.sources.tables import read_table, stream_table
from logweir.sources.workspace import new_folder
from logweir.streaming.chain import StreamingPipeline
from logweir.streaming.collector import Collector, FileCollector, ShardedCollector
from logweir.streaming.counters import ClientRegistry, PathCounter, ShardAlerts
from logweir.streaming.dashboard import Dashboard
from logweir.streaming.reports import ReportMerger
from logweir.streaming.windows import ClosedWindows, SlidingEstimates, WindowUpdates


def stream_collector(spark: SparkSession, tables: str) -> DataFrame:
    """Return five-second windows from the collector, which also writes JSON Lines and messages."""
    job = Collector(spark, new_folder(spark, "collector"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_jsonl_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records to a JSON Lines sink with a restart midway, then read them back."""
    log_df = read_table(spark, tables, "access_log")
    job_dir = new_folder(spark, "lines")
    with replayed(log_df, "received_at", parts=2) as replay:
        for _ in replay.deliveries:
            FileCollector(spark, job_dir).drain(replay.stream())
    return FileCollector(spark, job_dir).result()


def sharded_collection(spark: SparkSession, tables: str) -> DataFrame:
    """Route records to shards by request path and return each shard's output."""
    shards_df = read_table(spark, tables, "path_shards")
    job = ShardedCollector(spark, new_folder(spark, "shards"), shards_df)
    return job.drain(stream_table(spark, tables, "access_log")).result()


def dashboard_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dashboard summary: request rate, top status, distinct paths and top ten paths."""
    job = Dashboard(spark, new_folder(spark, "dashboard"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def collect_to_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming pipeline end to end and return the daily status table."""
    job = StreamingPipeline(spark, new_folder(spark, "chain"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_closed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the windows finalized one minute after they end, restarting the job midway."""
    log_df = read_table(spark, tables, "access_log")
    job_dir = new_folder(spark, "closed")
    with replayed(log_df, "received_at", parts=2) as replay:
        for _ in replay.deliveries:
            ClosedWindows(spark, job_dir).drain(replay.stream())
    closed_windows_df = ClosedWindows(spark, job_dir).result()
    return closed_windows_df.select(
        "window_start", "total_requests", "unique_ips", "top_path"
    )


def stream_partial_window_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-second partial results and final totals for five-second windows."""
    job = WindowUpdates(spark, new_folder(spark, "updates"))
    with replayed(
        read_table(spark, tables, "access_log"), "received_at", parts=3
    ) as replay:
        with job.start(replay.stream(), "200 milliseconds"):
            for _ in replay.deliveries:
                job.catch_up()
    return job.result()


def stream_approx_sliding_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct clients and p95 latency over five-minute sliding windows."""
    job = SlidingEstimates(spark, new_folder(spark, "estimates"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_path_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return cumulative request counts per path."""
    job = PathCounter(spark, new_folder(spark, "paths"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_client_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Return the request count and latest request for each client."""
    job = ClientRegistry(spark, new_folder(spark, "clients"))
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_shard_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Find five-minute windows in which a shard has a high server error rate."""
    shards_df = read_table(spark, tables, "path_shards")
    job = ShardAlerts(spark, new_folder(spark, "alerts"), shards_df)
    return job.drain(stream_table(spark, tables, "access_log")).result()


def stream_window_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert partial reports from all collectors into one merged row per window."""
    job = ReportMerger(spark, new_folder(spark, "reports"))
    return job.drain(stream_table(spark, tables, "window_reports")).result()
