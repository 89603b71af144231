"""Batch queries for time windows, trailing windows and record arrival times."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.publishing import publish_windows
from logweir.jobs.window_backfill import backfill_window_stats
from logweir.plans import arrivals, reports, snapshots, windows
from logweir.sources.tables import read_table
from logweir.sources.workspace import new_folder


def window_stats_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the collector's statistics for minute, hour, day and week windows."""
    log_df = read_table(spark, tables, "access_log")
    return backfill_window_stats(log_df, new_folder(spark, "backfill"))


def window_stats_arrow(spark: SparkSession, tables: str) -> DataFrame:
    """Publish five-second window statistics as a typed table for Arrow readers."""
    log_df = read_table(spark, tables, "access_log")
    return publish_windows(log_df, new_folder(spark, "windows"))


def collector_window_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruct each collector's windows, assigning late records to the open window."""
    return windows.collector_window_replay(read_table(spark, tables, "access_log"))


def window_report_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the collectors' window reports by hour."""
    return reports.hourly_rollup(read_table(spark, tables, "window_reports"))


def window_report_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Find window reports with missing or inconsistent metrics."""
    return reports.find_invalid_reports(read_table(spark, tables, "window_reports"))


def window_report_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in each collector's reports, which leave its rollups incomplete."""
    return reports.report_gaps(read_table(spark, tables, "window_reports"))


def late_record_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find records that arrive after a newer window has opened."""
    return arrivals.late_records(read_table(spark, tables, "access_log"))


def arrival_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile arrival delays per collector to help choose a watermark delay."""
    return arrivals.arrival_delay_profile(read_table(spark, tables, "access_log"))


def collector_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean and peak records per second by collector and hour for capacity planning."""
    return arrivals.collector_throughput(read_table(spark, tables, "access_log"))


def collector_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of more than five minutes in which a collector received no records."""
    return arrivals.collector_silences(read_table(spark, tables, "access_log"))


def trailing_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the monitor's trailing five-minute snapshot as of each record."""
    return snapshots.trailing_window_stats(read_table(spark, tables, "access_log"))


def requests_last_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dashboard's request rate and its 100-point rolling sum as of each record."""
    return arrivals.requests_last_minute(read_table(spark, tables, "access_log"))
