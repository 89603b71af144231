"""Backfill the window statistics table from stored records."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.functions.times import DAY, HOUR, MINUTE, WEEK, utc_date
from logweir.plans.windows import window_stats
from logweir.schemas import WINDOW_STATS_SCHEMA
from logweir.sources import folders
from logweir.sources.tables import read_parquet, replace_partitions
from logweir.sources.workspace import checkpoint

BACKFILL_SIZES = (MINUTE, HOUR, DAY, WEEK)

_PARTITIONS = {"window_seconds": "int", "window_date": "date"}


def backfill_window_stats(
    log: DataFrame,
    output_dir: str,
    window_sizes: Sequence[int] = BACKFILL_SIZES,
    period: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Upsert recomputed windows into `window_stats` under `output_dir` and return the full table.

    If `period` is given, only the windows that overlap it are recomputed, each from all of its
    records. All other existing windows are preserved.
    """
    spark = log.sparkSession
    path = f"{output_dir}/window_stats"
    schema = {**WINDOW_STATS_SCHEMA, **_PARTITIONS}
    stats = (
        _compute_overlapping_windows(log, window_sizes, *period)
        if period
        else window_stats(log, window_sizes)
    )
    stats = stats.withColumn("window_date", utc_date("window_start"))
    if folders.contains(spark, path, "window_seconds=*"):
        stats = checkpoint(stats)
        unchanged_stats = (
            read_parquet(spark, path, schema)
            .join(stats.select(*_PARTITIONS).distinct(), list(_PARTITIONS), "left_semi")
            .join(stats, ["window_seconds", "window_start"], "left_anti")
        )
        stats = stats.unionByName(unchanged_stats)
    replace_partitions(stats.hint("rebalance", *_PARTITIONS), path, *_PARTITIONS)
    return read_parquet(spark, path, schema).select(
        "window_seconds", *WINDOW_STATS_SCHEMA
    )


def _compute_overlapping_windows(
    log: DataFrame, window_sizes: Sequence[int], start: datetime, end: datetime
) -> DataFrame:
    margin = timedelta(seconds=max(window_sizes))
    windows = window_stats(
        log.filter(col("ts").between(start - margin, end + margin)), window_sizes
    )
    return windows.filter((col("window_end") > start) & (col("window_start") < end))
