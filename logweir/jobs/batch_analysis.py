"""Batch job that loads, cleans, stores and reports on JSON-lines logs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logweir.plans.cleaning import cleaning_audit, count_copies, filter_usable_rows
from logweir.plans.statuses import status_class_report, status_summary
from logweir.schemas import REQUIRED_FIELDS, RECORD_SCHEMA
from logweir.sources.jsonl import parse_lines, read_lines
from logweir.sources.tables import materialize_parquet
from logweir.sources.workspace import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchAnalysis:
    """Row counts, output tables and the status class report from a single run."""

    rows_loaded: int
    duplicates_dropped: int
    rows_kept: int
    records: DataFrame
    quarantine: DataFrame
    by_status: DataFrame
    by_class: DataFrame


def analyze_logs(spark: SparkSession, input_path: str, output: str) -> BatchAnalysis:
    """Run the job, overwriting the output tables `records`, `quarantine` and `by_status`.

    The quarantine table holds each file's distinct malformed lines with their occurrence counts.
    If the input path is missing, the job fails before overwriting anything.
    """
    is_record = col("is_object")
    # Null out file name and raw text on parsed records so one shuffle counts duplicates of both
    # records and malformed lines.
    lines = parse_lines(read_lines(spark, input_path)).withColumns(
        {name: when(~is_record, col(name)) for name in ("file_name", "raw_line")}
    )
    with cached(
        count_copies(lines, "is_object", "file_name", "raw_line")
    ) as deduped_df:
        parsed_df = deduped_df.filter(is_record)
        audit = cleaning_audit(parsed_df, REQUIRED_FIELDS).first()
        clean_df = filter_usable_rows(parsed_df, REQUIRED_FIELDS).select(*RECORD_SCHEMA)
        records = materialize_parquet(clean_df, f"{output}/records")
        malformed_df = deduped_df.filter(~is_record).select(
            "file_name", "raw_line", "copies"
        )
        quarantine = materialize_parquet(malformed_df, f"{output}/quarantine")

    counts = (audit.rows_before, audit.duplicates, audit.rows_final)
    logger.info("Loaded %d rows, dropped %d duplicates, kept %d rows", *counts)
    by_status = materialize_parquet(
        status_summary(records), f"{output}/by_status"
    ).orderBy("status")
    return BatchAnalysis(
        *counts, records, quarantine, by_status, status_class_report(records)
    )
