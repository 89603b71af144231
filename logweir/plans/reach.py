"""Distinct client and path counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from logweir.functions.paths import lenient_path
from logweir.functions.times import utc_date
from logweir.operators.facets import split_facets


def daily_distinct_counts(log: DataFrame) -> DataFrame:
    """Compute exact daily counts of distinct, first-seen and cumulative clients and paths."""
    requests = log.filter(isnotnull("ts")).select(
        utc_date("ts").alias("log_date"), "remote_addr", lenient_path().alias("path")
    )
    # In both windows, a partition has at most one row per day.
    value_window = Window.partitionBy("remote_addr", "path")
    cumulative_window = Window.orderBy("log_date")
    return (
        split_facets(requests, ["log_date"], ["remote_addr"], ["path"])
        .distinct()
        .withColumn("is_new", col("log_date") == F.min("log_date").over(value_window))
        .groupBy("log_date")
        .agg(
            count("remote_addr").alias("unique_ips"),
            count("path").alias("unique_paths"),
            expr("count_if(is_new AND remote_addr IS NOT NULL)").alias("new_ips"),
            expr("count_if(is_new AND path IS NOT NULL)").alias("new_paths"),
        )
        .withColumn("total_ips", F.sum("new_ips").over(cumulative_window))
        .withColumn("total_paths", F.sum("new_paths").over(cumulative_window))
    )
