"""CLI commands: batch commands are functions, and streaming jobs are classes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.address_expiry import RETENTION_HOURS, ExpiringArchive
from logweir.jobs.batch_analysis import analyze_logs
from logweir.jobs.daily_archive import DailyArchive
from logweir.jobs.file_checks import profile_logs
from logweir.jobs.incremental_load import IncrementalLog
from logweir.jobs.log_store import MAX_ROWS_PER_FILE, ROWS_PER_FILE, LogStore
from logweir.jobs.publishing import publish_anonymized_log
from logweir.jobs.quality_gate import run_quality_gate
from logweir.jobs.window_backfill import BACKFILL_SIZES, backfill_window_stats
from logweir.queries.catalog import named_queries
from logweir.schemas import RECORD_SCHEMA, TABLE_SCHEMAS, ColumnTypes
from logweir.sources.tables import read_input, materialize_parquet
from logweir.streaming import collector, consumers, counters, monitor, windows
from logweir.streaming.chain import StreamingPipeline
from logweir.streaming.cleaning import TopicCleaner
from logweir.streaming.dashboard import Dashboard
from logweir.streaming.intake import DashboardFeed, Intake
from logweir.streaming.reports import ReportMerger

_MAX_DISPLAY_ROWS = 50


def analyze(spark: SparkSession, log_files: str, output: str) -> None:
    """Load and clean JSON-lines logs, write them as Parquet, and report by status and class."""
    result = analyze_logs(spark, log_files, output)
    print(
        f"Loaded {result.rows_loaded} rows, dropped {result.duplicates_dropped} duplicates, "
        f"kept {result.rows_kept} rows"
    )
    show(result.by_status)
    show(result.by_class)


def profile(spark: SparkSession, log_files: str) -> None:
    """Preview five records from JSON-lines logs and profile each column's type and nulls."""
    show(profile_logs(spark, log_files))


def load(spark: SparkSession, log_files: str, output: str) -> None:
    """Incrementally merge new JSON-lines files and appended lines into the cleaned table."""
    print(
        f"Loaded {IncrementalLog(spark, output).load_new_files(log_files)} new or grown files"
    )


def validate(
    spark: SparkSession, access_log: str, output: str, strict_octets: bool = False
) -> None:
    """Split a log into valid rows with masked IPs and quarantined rows with validation errors."""
    show(
        run_quality_gate(
            _read_log(spark, access_log), output, strict_octets
        ).error_counts
    )


def anonymize(spark: SparkSession, access_log: str, output: str) -> None:
    """Publish a copy of a log with IP addresses masked to their network prefix."""
    publish_anonymized_log(_read_log(spark, access_log), output)


def archive(
    spark: SparkSession, access_log: str, output: str, day: date | None = None
) -> None:
    """Write the cleaned log partitioned by date, or rebuild a single partition."""
    log_df = _read_log(spark, access_log, RECORD_SCHEMA)
    daily_archive = DailyArchive(spark, output)
    if day:
        daily_archive.rebuild_day(log_df, day)
    else:
        daily_archive.write(log_df)


def expire(
    spark: SparkSession,
    output: str,
    keep_hours: int = RETENTION_HOURS,
    add_from: str | None = None,
) -> None:
    """Mask IP addresses that are past the retention period in a raw log archive."""
    raw_archive = ExpiringArchive(spark, output)
    if add_from:
        raw_archive.add(_read_log(spark, add_from))
    raw_archive.expire_addresses(keep_hours)


def backfill(
    spark: SparkSession,
    access_log: str,
    output: str,
    sizes: Sequence[int] = BACKFILL_SIZES,
    period: tuple[datetime, datetime] | None = None,
) -> None:
    """Recompute window statistics from stored records."""
    backfill_window_stats(
        _read_log(spark, access_log, RECORD_SCHEMA), output, sizes, period
    )


def compact(
    spark: SparkSession,
    store: str,
    rows_per_file: int = ROWS_PER_FILE,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Compact small files in completed date partitions and list the files that can be deleted."""
    log_store = LogStore(spark, store)
    log_store.compact(rows_per_file, max_rows_per_file)
    for replaced_file in log_store.replaced_files().toLocalIterator():
        print(replaced_file.path)


def sql(spark: SparkSession, table: str, statement: str) -> None:
    """Run a SQL statement against a Parquet table registered as the temporary view `logs`."""
    spark.read.parquet(table).createOrReplaceTempView("logs")
    show(spark.sql(statement))


def query(
    spark: SparkSession, name: str, tables: str, save_to: str | None = None
) -> None:
    """Run a predefined query and show its first rows."""
    result = named_queries()[name](spark, tables)
    show(materialize_parquet(result, f"{save_to}/{name}") if save_to else result)


BATCH_COMMANDS = (
    analyze,
    profile,
    load,
    validate,
    anonymize,
    archive,
    expire,
    backfill,
    compact,
    sql,
    query,
)

# Streaming jobs by command name, grouped by the table that defines their input schema.
STREAM_JOBS = {
    "access_log": {
        "collect": collector.Collector,
        "collect-files": collector.FileCollector,
        "collect-shards": collector.ShardedCollector,
        "chain": StreamingPipeline,
        "dashboard": Dashboard,
        "closed-windows": windows.ClosedWindows,
        "window-updates": windows.WindowUpdates,
        "sliding-estimates": windows.SlidingEstimates,
        "count-paths": counters.PathCounter,
        "track-clients": counters.ClientRegistry,
        "shard-alerts": counters.ShardAlerts,
    },
    "topic_messages": {
        "monitor": monitor.Monitor,
        "tail": monitor.LiveTail,
        "decode": consumers.EntryDecoder,
        "demux": consumers.Demultiplexer,
        "export": consumers.StatsExporter,
        "count-statuses": consumers.StatusCounter,
        "validate-topic": consumers.EntryValidator,
        "clean-topic": TopicCleaner,
        "ingest": Intake,
        "feed-dashboard": DashboardFeed,
    },
    "window_reports": {"merge-reports": ReportMerger},
}


def show(df: DataFrame) -> None:
    """Print the first rows of a DataFrame."""
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _read_log(
    spark: SparkSession, path: str, schema: ColumnTypes = TABLE_SCHEMAS["access_log"]
) -> DataFrame:
    store = LogStore(spark, path)
    if store.was_compacted():
        return store.read().select(*schema)
    return read_input(spark, path, schema)
