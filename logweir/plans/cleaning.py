"""Remove duplicate, incomplete and invalid records, and audit what was dropped."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from logweir.functions.validation import is_valid_status, is_valid_response_time
from logweir.schemas import RECORD_SCHEMA


def filter_usable_rows(
    log: DataFrame, required: Iterable[str] = RECORD_SCHEMA
) -> DataFrame:
    """Keep rows with all required fields, a valid status and a valid response time."""
    for field in required:
        log = log.filter(isnotnull(field))
    return log.filter(is_valid_status() & is_valid_response_time())


def clean_records(log: DataFrame, required: Iterable[str] = RECORD_SCHEMA) -> DataFrame:
    """Return the distinct valid records, filtering first to reduce the shuffle."""
    return filter_usable_rows(log, required).select(*RECORD_SCHEMA).distinct()


def clean_log(log: DataFrame) -> DataFrame:
    """Deduplicate the valid records, keeping the smallest `entry_id` for each."""
    deduped = (
        filter_usable_rows(log)
        .groupBy(*RECORD_SCHEMA)
        .agg(F.min("entry_id").alias("entry_id"))
    )
    return deduped.select("entry_id", *RECORD_SCHEMA)


def count_copies(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the `copies` of each distinct record, including invalid ones."""
    return log.groupBy(*RECORD_SCHEMA, *extra_keys).agg(count("*").alias("copies"))


def cleaning_audit(
    copy_counts: DataFrame, required: Iterable[str] = RECORD_SCHEMA
) -> DataFrame:
    """Summarize the output of `count_copies` in one audit row.

    Each dropped row is counted under the first rule it fails.
    """
    has_nulls = array_contains(array(*map(isnull, required)), True)
    outcome = (
        when(has_nulls, "null_rows")
        .when(~is_valid_status(), "bad_status")
        .when(~is_valid_response_time(), "bad_time")
        .otherwise("rows_final")
    )
    total_rows = coalesce(F.sum("copies"), lit(0))
    outcomes = ("null_rows", "bad_status", "bad_time", "rows_final")
    return copy_counts.agg(
        total_rows.alias("rows_before"),
        (total_rows - count("*")).alias("duplicates"),
        *[count_if(outcome == name).alias(name) for name in outcomes],
    )


def duplicate_records(log: DataFrame) -> DataFrame:
    """Return the copy count, collector count and arrival time range of each duplicated record."""
    return (
        log.groupBy(*RECORD_SCHEMA)
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            count("*").alias("copies"),
            count_distinct("collector").alias("collector_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("copies > 1")
        .drop(*RECORD_SCHEMA)
    )
