"""Validation and aggregation of window reports from collectors whose records are not retained."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
)

from logweir.functions.numbers import finite_or_null
from logweir.functions.times import HOUR, MICROS_PER_SECOND, floor_time
from logweir.operators.ordered import max_before, with_running_aggregates
from logweir.schemas import STATUS_CLASS_COLUMNS, ColumnTypes

RESPONSE_TIME_COLUMNS = ("avg_response_time", "max_response_time", "min_response_time")

# Metrics for any number of reports, in a form that can be re-aggregated.
_ADDITIVE_METRICS: ColumnTypes = {
    **dict.fromkeys(
        ["report_count", "total_requests", *STATUS_CLASS_COLUMNS, "timed_requests"],
        "bigint",
    ),
    "time_sum": "double",
}
MERGEABLE_METRICS: ColumnTypes = {
    **_ADDITIVE_METRICS,
    "max_response_time": "double",
    "min_response_time": "double",
}


def with_mergeable_metrics(reports: DataFrame) -> DataFrame:
    """Add or replace each report's `MERGEABLE_METRICS` columns, nulling unusable response times."""
    avg_time = finite_or_null("avg_response_time")
    total_requests = col("total_requests")
    weight = when(avg_time.isNotNull() & (total_requests > 0), total_requests)
    return reports.fillna(0, list(STATUS_CLASS_COLUMNS)).withColumns(
        {
            "report_count": lit(1).cast("bigint"),
            "timed_requests": weight,
            "time_sum": avg_time * weight,
            "max_response_time": finite_or_null("max_response_time"),
            "min_response_time": finite_or_null("min_response_time"),
        }
    )


def merge_metrics(
    metrics: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `MERGEABLE_METRICS` by key, weighting `avg_response_time` by request count."""
    return metrics.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_METRICS],
        (F.sum("time_sum") / F.sum("timed_requests")).alias("avg_response_time"),
        F.max("max_response_time").alias("max_response_time"),
        F.min("min_response_time").alias("min_response_time"),
        *extra_aggs,
    )


def hourly_rollup(reports: DataFrame) -> DataFrame:
    """Roll up deduplicated reports by hour, with bounds for the non-additive distinct IP count."""
    merged = merge_metrics(
        with_mergeable_metrics(reports.drop("top_path").distinct()).fillna(
            {"unique_ips": 0}
        ),
        [floor_time("window_start", HOUR).alias("hour_start")],
        count_distinct("collector").alias("collector_count"),
        F.max("unique_ips").alias("unique_ips_low"),
        F.sum("unique_ips").alias("unique_ips_high"),
    )
    count_cols = [
        "report_count",
        "collector_count",
        "total_requests",
        *STATUS_CLASS_COLUMNS,
    ]
    return merged.select(
        "hour_start",
        *count_cols,
        *RESPONSE_TIME_COLUMNS,
        "unique_ips_low",
        "unique_ips_high",
    )


def report_gaps(reports: DataFrame) -> DataFrame:
    """Find gaps in report coverage between each collector's first and last window."""
    window_cols = ["window_start", "window_end"]
    intervals = (
        reports.filter("window_start < window_end")
        .select("collector", *window_cols)
        .distinct()
    )
    gap_seconds = (
        unix_micros("window_start") - unix_micros("gap_start")
    ) / MICROS_PER_SECOND
    return (
        with_running_aggregates(
            intervals, ["collector"], window_cols, gap_start=max_before("window_end")
        )
        .filter("gap_start < window_start")
        .select(
            "collector",
            "gap_start",
            col("window_start").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def find_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return distinct reports with missing or inconsistent metrics, listing the failed checks."""
    avg_time, max_time, min_time = time_cols = [
        finite_or_null(name) for name in RESPONSE_TIME_COLUMNS
    ]
    has_missing_time = reduce(or_, map(isnull, time_cols))
    has_missing_field = reduce(
        or_, map(isnull, [*STATUS_CLASS_COLUMNS, "unique_ips", "top_path"])
    )
    class_sum = sum(
        coalesce(name, lit(0)).cast("decimal(20,0)") for name in STATUS_CLASS_COLUMNS
    )
    checks = {
        "missing_value": has_missing_time | has_missing_field,
        "empty_window": expr("window_end <= window_start OR total_requests < 1"),
        "class_sum": class_sum > col("total_requests"),
        "time_order": ~has_missing_time & ~avg_time.between(min_time, max_time),
        "client_count": expr("unique_ips < 1 OR unique_ips > total_requests"),
    }
    problems = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return (
        reports.filter(reduce(or_, checks.values()))
        .select("report_id", "collector", problems.alias("problems"))
        .distinct()
    )
