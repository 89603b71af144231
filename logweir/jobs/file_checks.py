"""Utility jobs that parse and profile log files and reconcile them against a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from logweir.plans.delivery import reconcile_records, reconciliation_by_hour
from logweir.plans.files import column_profile
from logweir.schemas import RECORD_SCHEMA
from logweir.sources.jsonl import line_records, parse_lines, read_lines
from logweir.sources.messages import topic_records
from logweir.sources.tables import (
    save_parquet,
    materialize_parquet,
    materialize_partitioned,
)
from logweir.sources.workspace import cached


def import_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse each line once and return the typed records.

    Parsed records are written to `lines/destination=records`. Malformed lines are written, with
    their raw text, to `lines/destination=quarantine`.
    """
    routed_df = parse_lines(lines).withColumns(
        {
            "raw_line": expr("IF(is_object, NULL, raw_line)"),
            "destination": expr("IF(is_object, 'records', 'quarantine')"),
        }
    )
    stored_df = materialize_partitioned(
        routed_df.drop("is_object"), f"{output}/lines", "destination"
    )
    return stored_df.filter("destination = 'records'").drop("destination", "raw_line")


def profile_logs(
    spark: SparkSession, input_path: str, preview_rows: int = 5
) -> DataFrame:
    """Print a preview of JSON-lines files and return a column profile of all their records."""
    records = line_records(read_lines(spark, input_path)).select(*RECORD_SCHEMA)
    records.show(preview_rows, truncate=40)
    return column_profile(records)


def reconcile(lines: DataFrame, messages: DataFrame, output: str) -> DataFrame:
    """Write records absent from the files or the topic to `missing`; return hourly counts."""
    with cached(
        reconcile_records(line_records(lines), topic_records(messages))
    ) as reconciled_df:
        save_parquet(
            reconciled_df.filter(isnotnull("missing_from")), f"{output}/missing"
        )
        return materialize_parquet(
            reconciliation_by_hour(reconciled_df), f"{output}/by_hour"
        )
