"""Traffic by path: top paths, per-endpoint errors and path prefix rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    when,
)

from logweir.functions.paths import join_segments, lenient_path, path_segments
from logweir.functions.statuses import is_error, is_server_error
from logweir.functions.times import HOUR, floor_time, time_id_sort_key
from logweir.functions.validation import is_valid_status
from logweir.operators.ranking import top_per_group
from logweir.schemas import ARRIVAL_ORDER


def top_paths(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most requested paths in the log, breaking ties by earliest arrival."""
    ranked = _count_paths(log).orderBy(desc("request_count"), "first_arrival")
    return ranked.limit(top_n).drop("first_arrival")


def top_paths_by_hour(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top paths and their traffic share, breaking ties by earliest arrival."""
    hourly = log.filter(isnotnull("ts")).withColumn(
        "hour_start", floor_time("ts", HOUR)
    )
    sort_order = [desc("request_count"), "first_arrival"]
    ranked = top_per_group(
        _count_paths(hourly, "hour_start"),
        ["hour_start"],
        sort_order,
        top_n,
        "path_rank",
    )
    totals = hourly.groupBy("hour_start").agg(count("*").alias("total"))
    return ranked.join(totals, "hour_start").selectExpr(
        "hour_start",
        "path_rank",
        "path",
        "request_count",
        "request_count / total AS traffic_share",
    )


def path_status_profile(log: DataFrame) -> DataFrame:
    """Compute request counts by status class, error rate and last error time for each path."""
    status = col("status")
    return (
        log.filter(is_valid_status())
        .groupBy(lenient_path().alias("path"))
        .agg(
            count("*").alias("request_count"),
            *[
                count_if(status.between(100 * digit, 100 * digit + 99)).alias(
                    f"count_{digit}xx"
                )
                for digit in range(2, 6)
            ],
            (count_if(is_error()) / count("*")).alias("error_share"),
            F.max(when(is_error(), col("ts"))).alias("last_error_at"),
        )
    )


def path_tree_traffic(log: DataFrame, max_depth: int = 3) -> DataFrame:
    """Count requests, clients and server errors per path prefix, from the root to `max_depth`."""
    segments = col("segments")
    depths = sequence(lit(0), least(size(segments), lit(max_depth)))
    return (
        log.withColumn("segments", path_segments(lenient_path()))
        .withColumn("depth", explode(depths))
        .groupBy(
            join_segments(F.slice(segments, 1, col("depth"))).alias("prefix"), "depth"
        )
        .agg(
            count("*").alias("request_count"),
            count_distinct("remote_addr").alias("unique_ips"),
            count_if(is_server_error()).alias("server_errors"),
        )
    )


def _count_paths(log: DataFrame, *extra_keys: str) -> DataFrame:
    return log.groupBy(*extra_keys, lenient_path().alias("path")).agg(
        count("*").alias("request_count"),
        F.min(time_id_sort_key(*ARRIVAL_ORDER)).alias("first_arrival"),
    )
