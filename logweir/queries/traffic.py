"""Reports on statuses, paths, latency, clients, shards and incidents."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import HOUR, floor_time
from logweir.jobs.publishing import publish_clean_log
from logweir.plans import (
    clients,
    incidents,
    latency,
    paths,
    reach,
    scanners,
    shards,
    snapshots,
    statuses,
)
from logweir.plans.cleaning import clean_records
from logweir.sources.tables import read_table
from logweir.sources.workspace import new_folder


def traffic_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize statuses, top path, distinct paths, and mean and percentile latency in one row."""
    return snapshots.traffic_overview(read_table(spark, tables, "access_log"))


def status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute request count and mean, min and max latency per status code in the cleaned log."""
    return statuses.status_summary(
        clean_records(read_table(spark, tables, "access_log"))
    )


def status_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per status code, most frequent first."""
    return statuses.status_distribution(read_table(spark, tables, "access_log"))


def status_distribution_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the status distribution and most frequent status per minute."""
    return statuses.status_distribution_by_minute(
        read_table(spark, tables, "access_log")
    )


def status_class_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the cleaned log as the `clean_logs` view and report its status classes per hour."""
    log_df = read_table(spark, tables, "access_log")
    clean_df = publish_clean_log(log_df, new_folder(spark, "clean"))
    hourly_df = clean_df.withColumn("hour_start", floor_time("ts", HOUR))
    return statuses.status_class_report(hourly_df, "hour_start")


def status_class_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report status codes missing from the collectors' lists, with their traffic volume."""
    return statuses.status_class_coverage(read_table(spark, tables, "access_log"))


def top_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most requested paths."""
    return paths.top_paths(read_table(spark, tables, "access_log"))


def top_paths_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most requested paths per hour, with their share of hourly traffic."""
    return paths.top_paths_by_hour(read_table(spark, tables, "access_log"))


def path_status_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per path by status class to find broken and failing endpoints."""
    return paths.path_status_profile(read_table(spark, tables, "access_log"))


def path_tree_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up traffic over the first three levels of the path hierarchy."""
    return paths.path_tree_traffic(read_table(spark, tables, "access_log"))


def path_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact mean, median and p95 latency per path."""
    return latency.path_latency_percentiles(read_table(spark, tables, "access_log"))


def path_latency_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each path's baseline latency and alert threshold, excluding slow outliers."""
    return latency.path_latency_baseline(read_table(spark, tables, "access_log"))


def slowest_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten slowest requests per hour, with the typical latency of their path."""
    return latency.slowest_requests(read_table(spark, tables, "access_log"))


def latency_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each path's p95 latency day over day to detect regressions after releases."""
    return latency.latency_regressions(read_table(spark, tables, "access_log"))


def top_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 busiest IP addresses with their traffic share, distinct paths and errors."""
    return clients.top_clients(read_table(spark, tables, "access_log"))


def network_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate traffic, errors and latency per masked client network."""
    return clients.network_traffic(read_table(spark, tables, "access_log"))


def user_agent_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate traffic, clients and errors per user agent, ignoring versions."""
    return clients.user_agent_traffic(read_table(spark, tables, "access_log"))


def client_peak_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each client's peak 60-second request rate as a basis for rate limits."""
    return clients.client_peak_rate(read_table(spark, tables, "access_log"))


def client_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each client's requests, splitting on gaps of more than 30 minutes."""
    return clients.client_sessions(read_table(spark, tables, "access_log"))


def daily_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact daily counts of distinct, first-seen and cumulative clients and paths."""
    return reach.daily_distinct_counts(read_table(spark, tables, "access_log"))


def scanner_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group IP addresses that probe the same nonexistent paths."""
    return scanners.scanner_groups(read_table(spark, tables, "access_log"))


def shard_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate traffic, errors and latency per shard and hour to detect load skew."""
    log_df = read_table(spark, tables, "access_log")
    return shards.shard_traffic(log_df, read_table(spark, tables, "path_shards"))


def shard_map_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find paths that are unmapped, mapped to multiple shards, or mapped but never requested."""
    log_df = read_table(spark, tables, "access_log")
    return shards.shard_map_audit(log_df, read_table(spark, tables, "path_shards"))


def error_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Group consecutive minutes of elevated server errors into incidents and report the impact."""
    return incidents.error_episodes(read_table(spark, tables, "access_log"))


def traffic_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect per-minute traffic spikes relative to the preceding hour, with their top client."""
    return incidents.traffic_spikes(read_table(spark, tables, "access_log"))
