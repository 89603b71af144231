"""Exact medians and percentiles for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task's memory.
`rank_values` ranks them across the cluster instead, and the aggregates here use its output:

    rank_values(df, ["path"], "response_time").groupBy("path").agg(median(), nearest_rank(95))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from logweir.operators.ordered import group_sum, with_running_aggregates, sum_before


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct `value`, with its frequency in `copies`."""
    return df.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("copies")
    )


def rank_value_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the count of the group's rows with a smaller value (`below`) and its size (`total`)."""
    return with_running_aggregates(
        value_counts,
        keys,
        ["value"],
        below=sum_before("copies"),
        total=group_sum("copies"),
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count and rank the non-null values of a column."""
    return rank_value_counts(
        count_values(df.filter(isnotnull(value_col)), keys, value_col), keys
    )


def row_count(condition: Column | None = None) -> Column:
    """Count the ranked rows, optionally only those whose `value` satisfies `condition`."""
    if condition is None:
        return F.sum("copies")
    return F.sum(when(condition, col("copies")).otherwise(0))


def mean() -> Column:
    """Return the mean of the ranked values."""
    return expr("sum(CAST(value AS DOUBLE) * copies) / sum(copies)")


def median() -> Column:
    """Return the median, averaging the two middle values for an even count."""
    return (_value_at("(total - 1) div 2") + _value_at("total div 2")) / 2


def nearest_rank(percentile: int) -> Column:
    """Return the value at zero-based position `percentile * n // 100`, without interpolation."""
    return _value_at(f"total * {percentile} div 100")


def _value_at(position: str) -> Column:
    return expr(f"max(IF(below <= {position}, value, NULL))")
