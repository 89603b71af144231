"""Traffic and latency by status code and status class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    when,
)

from logweir.functions.statuses import listed_class, range_class, status_counts
from logweir.functions.times import MINUTE, floor_time, time_id_sort_key
from logweir.operators import percentiles
from logweir.operators.joins import null_safe_join
from logweir.operators.ranking import most_frequent
from logweir.schemas import ARRIVAL_ORDER


def status_summary(records: DataFrame) -> DataFrame:
    """Compute mean, min and max response time and the row count per status, sorted by status."""
    return (
        records.groupBy("status")
        .agg(
            avg("response_time").alias("avg_rt"),
            F.min("response_time").alias("min_rt"),
            F.max("response_time").alias("max_rt"),
            count("*").alias("count"),
        )
        .orderBy("status")
    )


def status_class_report(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute request count, mean and exact median latency, and distinct clients per status class.

    Expects cleaned records. Codes below 200 have a null class, which sorts last. The input is
    scanned twice, so it should come from a materialized table.
    """
    keys = [*extra_keys, "status_group"]
    classified = records.withColumn("status_group", range_class())
    latency_stats = (
        percentiles.rank_values(classified, keys, "response_time")
        .groupBy(*keys)
        .agg(
            percentiles.row_count().alias("request_count"),
            percentiles.mean().alias("avg_response_time"),
            percentiles.median().alias("median_rt"),
        )
    )
    client_counts = classified.groupBy(*keys).agg(
        count_distinct("remote_addr").alias("unique_ips")
    )
    return null_safe_join(latency_stats, client_counts, keys).orderBy(
        *map(asc_nulls_last, keys)
    )


def status_class_coverage(log: DataFrame) -> DataFrame:
    """Classify each status by range and by the collectors' lists, with its range class share."""
    # Each unclassified code gets its own window partition, so no partition exceeds 100 rows.
    class_window = Window.partitionBy(
        coalesce("range_class", col("status").cast("string"))
    )
    share = col("request_count") / F.sum("request_count").over(class_window)
    return (
        log.groupBy("status")
        .agg(
            range_class().alias("range_class"),
            listed_class().alias("listed_class"),
            count("*").alias("request_count"),
        )
        .withColumn("class_share", when(isnotnull("range_class"), share))
    )


def status_distribution(log: DataFrame) -> DataFrame:
    """Count rows per status, most frequent first, treating a null status as 0."""
    counts = (
        log.fillna({"status": 0})
        .groupBy("status")
        .agg(count("*").alias("request_count"))
    )
    return counts.orderBy(desc("request_count"), "status")


def status_distribution_by_minute(log: DataFrame) -> DataFrame:
    """Compute status counts and the top status per minute, breaking ties by earliest arrival."""
    return (
        log.filter(isnotnull("ts"))
        .fillna({"status": 0})
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"), "status")
        .agg(
            count("*").alias("n"),
            F.min(time_id_sort_key(*ARRIVAL_ORDER)).alias("first_arrival"),
        )
        .groupBy("minute_start")
        .agg(
            F.sum("n").alias("total_requests"),
            status_counts("n").alias("status_distribution"),
            most_frequent("status", "n", tie="first_arrival").alias("top_status"),
            F.max("n").alias("top_status_count"),
        )
    )
