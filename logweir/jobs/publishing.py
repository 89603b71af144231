"""Publish cleaned logs, anonymized logs, sketches and window statistics for downstream consumers."""

from pyspark.sql import DataFrame

from logweir.plans.cleaning import clean_records
from logweir.plans.estimates import hourly_client_sketches
from logweir.plans.quality import anonymize
from logweir.plans.windows import WINDOW_SECONDS, window_stats
from logweir.schemas import RECORD_SCHEMA, WINDOW_STATS_SCHEMA
from logweir.sources.tables import materialize_parquet


def publish_clean_log(
    log: DataFrame, output_dir: str, view_name: str = "clean_logs"
) -> DataFrame:
    """Write the cleaned records and register them as the temporary view `view_name`."""
    records = materialize_parquet(clean_records(log), f"{output_dir}/records")
    records.createOrReplaceTempView(view_name)
    return records


def publish_anonymized_log(log: DataFrame, output_dir: str) -> DataFrame:
    """Write every row with the client address masked to its network."""
    return materialize_parquet(
        anonymize(log.select("entry_id", *RECORD_SCHEMA)), f"{output_dir}/anonymized"
    )


def publish_client_sketches(log: DataFrame, output_dir: str) -> DataFrame:
    """Write hourly client sketches, which can be merged for estimates over longer periods."""
    return materialize_parquet(
        hourly_client_sketches(log), f"{output_dir}/client_sketches"
    )


def publish_windows(
    log: DataFrame, output_dir: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Write window statistics with microsecond timestamps and 64-bit counts for Arrow readers."""
    return materialize_parquet(
        window_stats(log, [seconds]).select(*WINDOW_STATS_SCHEMA),
        f"{output_dir}/windows",
    )
