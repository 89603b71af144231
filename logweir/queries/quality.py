"""Queries that clean, validate and mask the access log."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.publishing import publish_anonymized_log
from logweir.jobs.quality_gate import run_quality_gate
from logweir.plans import cleaning, quality
from logweir.sources.tables import read_table
from logweir.sources.workspace import new_folder


def clean_log(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the log and drop rows with missing fields or invalid statuses or times."""
    return cleaning.clean_log(read_table(spark, tables, "access_log"))


def clean_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule."""
    return cleaning.cleaning_audit(
        cleaning.count_copies(read_table(spark, tables, "access_log"))
    )


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate records to help trace retries and duplicate routing."""
    return cleaning.duplicate_records(read_table(spark, tables, "access_log"))


def quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the quality gate and return each row's destination, errors and masked IP address."""
    log_df = read_table(spark, tables, "access_log")
    return run_quality_gate(log_df, new_folder(spark, "gate")).routing()


def validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that fail each validation rule and those that fail only that rule."""
    return quality.validation_report(read_table(spark, tables, "access_log"))


def address_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the format and octet ranges of each client IP address."""
    return quality.address_checks(read_table(spark, tables, "access_log"))


def rejected_paths(spark: SparkSession, tables: str) -> DataFrame:
    """List paths that fail validation, distinguishing query strings from malformed paths."""
    return quality.rejected_paths(read_table(spark, tables, "access_log"))


def path_rule_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Find requests whose path is parsed differently by collectors and consumers."""
    return quality.path_rule_disagreements(read_table(spark, tables, "access_log"))


def anonymized_log(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the log with IP addresses truncated to their network prefix."""
    log_df = read_table(spark, tables, "access_log")
    return publish_anonymized_log(log_df, new_folder(spark, "anonymized"))


def collector_quality_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid, duplicate and null-timestamp rows per collector and hour to locate faults."""
    return quality.collector_quality_by_hour(read_table(spark, tables, "access_log"))
