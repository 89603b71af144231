"""Queries over JSON Lines log files and log archives."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import file_checks
from logweir.jobs.address_expiry import ExpiringArchive
from logweir.jobs.batch_analysis import analyze_logs
from logweir.jobs.daily_archive import DailyArchive
from logweir.jobs.incremental_load import IncrementalLog
from logweir.jobs.log_store import LogStore
from logweir.plans.files import file_report, observed_fields
from logweir.sources.jsonl import read_lines, write_lines
from logweir.sources.tables import read_table, stream_table
from logweir.sources.workspace import checkpoint, new_folder, scratch_folder
from logweir.streaming.intake import DashboardFeed, Intake


def batch_log_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Load, clean and store the log files, and report traffic and latency per status class."""
    with _temporary_log_files(spark, tables) as log_dir:
        return analyze_logs(spark, log_dir, new_folder(spark, "analysis")).by_class


def jsonl_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse log lines from all writers into typed records with normalized timestamps."""
    lines_df = read_table(spark, tables, "log_lines")
    return file_checks.import_lines(lines_df, new_folder(spark, "import")).drop(
        "file_name"
    )


def jsonl_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the valid line count and time range per log file to find corrupt or stale files."""
    with _temporary_log_files(spark, tables) as log_dir:
        return checkpoint(file_report(read_lines(spark, log_dir)))


def load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile row counts, types and nulls in the log files, and print five sample records."""
    with _temporary_log_files(spark, tables) as log_dir:
        return checkpoint(file_checks.profile_logs(spark, log_dir))


def jsonl_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the keys and value types in the log files to detect schema drift between writers."""
    return observed_fields(read_table(spark, tables, "log_lines"))


def incremental_log_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the log files in two incremental runs and return the cleaned table."""
    lines_df = read_table(spark, tables, "log_lines")
    job_dir = new_folder(spark, "incremental")
    loader = IncrementalLog(spark, job_dir)
    in_first_batch = F.hash("file_name") < 0
    with scratch_folder(spark, "files") as landing_dir:
        for batch_filter in (in_first_batch, ~in_first_batch):
            write_lines(lines_df.filter(batch_filter), landing_dir)
            loader.load_new_files(landing_dir)
    return loader.records()


def raw_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the log files and the entry topic as `access_log` rows with stable IDs."""
    with _temporary_log_files(spark, tables) as log_dir:
        job = Intake(spark, new_folder(spark, "intake"), log_dir)
        return job.drain(stream_table(spark, tables, "topic_messages")).result()


def raw_logs_to_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute dashboard counters from valid records, deduplicated across the files and topic."""
    with _temporary_log_files(spark, tables) as log_dir:
        job = DashboardFeed(
            spark, new_folder(spark, "feed"), log_dir, strict_octets=True
        )
        return job.drain(stream_table(spark, tables, "topic_messages")).result()


def log_file_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the hourly files of completed days and return each log row with its source file."""
    store = LogStore(spark, new_folder(spark, "store"))
    store.append(read_table(spark, tables, "access_log"))
    store.compact()
    return store.read()


def daily_parquet_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write the full daily archive, rebuild its latest day and return its contents."""
    log_df = read_table(spark, tables, "access_log")
    archive = DailyArchive(spark, new_folder(spark, "archive"))
    archive.write(log_df)
    if day := archive.latest_day():
        archive.rebuild_day(log_df, day)
    return archive.contents()


def archive_address_expiry(spark: SparkSession, tables: str) -> DataFrame:
    """Return the archived IP addresses after masking those older than 48 hours."""
    archive = ExpiringArchive(spark, new_folder(spark, "expiry"))
    archive.add(read_table(spark, tables, "access_log"))
    archive.expire_addresses()
    archive_df = archive.read().withColumnRenamed("remote_addr", "stored_addr")
    return archive_df.select("entry_id", "received_at", "expired", "stored_addr")


@contextmanager
def _temporary_log_files(spark: SparkSession, tables: str) -> Iterator[str]:
    """Write `log_lines` as log files in a temporary directory and yield its path."""
    with scratch_folder(spark, "files") as log_dir:
        write_lines(read_table(spark, tables, "log_lines"), log_dir)
        yield log_dir
