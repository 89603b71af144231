"""Detect server error episodes and traffic spikes at minute granularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, row_number

from logweir.functions.paths import lenient_path
from logweir.functions.statuses import is_failing, is_server_error
from logweir.functions.times import MINUTE, to_time_slot, slot_start
from logweir.operators.facets import split_facets
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import with_trailing_sums
from logweir.operators.ranking import most_frequent
from logweir.sources.workspace import checkpoint


def error_episodes(
    log: DataFrame, min_requests: int = 10, min_share: float = 0.1
) -> DataFrame:
    """Group consecutive minutes with a high server error rate into episodes.

    Each episode includes its number of affected clients and the path with the most errors.
    """
    requests = _with_minute(log)
    # Gaps and islands: minute minus row number is constant across consecutive minutes. The window
    # holds one row per failing minute, so its size is bounded by the time range, not by traffic.
    failing_minutes = checkpoint(
        requests.groupBy("minute")
        .agg(
            F.count("*").alias("requests"), count_if(is_server_error()).alias("errors")
        )
        .filter(is_failing("requests", "errors", min_requests, min_share))
        .withColumn(
            "episode", col("minute") - row_number().over(Window.orderBy("minute"))
        )
    )
    episodes = failing_minutes.groupBy("episode").agg(
        slot_start(F.min("minute"), MINUTE).alias("episode_start"),
        slot_start(F.max("minute") + 1, MINUTE).alias("episode_end"),
        F.sum("requests").alias("request_count"),
        F.sum("errors").alias("error_count"),
    )
    errors = (
        requests.filter(is_server_error())
        .join(broadcast_if_small(failing_minutes.select("minute", "episode")), "minute")
        .withColumn("path", lenient_path())
    )
    impact = (
        split_facets(errors, ["episode"], ["remote_addr"], ["path"])
        .groupBy("episode", "remote_addr", "path")
        .count()
        .groupBy("episode")
        .agg(
            F.count("remote_addr").alias("affected_ips"),
            most_frequent("path", "count").alias("top_error_path"),
        )
    )
    return episodes.join(impact, "episode").drop("episode")


def traffic_spikes(
    log: DataFrame,
    baseline_minutes: int = 60,
    min_requests: int = 20,
    factor: float = 3.0,
) -> DataFrame:
    """Find minutes with traffic above `factor` times the trailing mean, and their top client."""
    requests = _with_minute(log)
    minute_stats = (
        requests.groupBy("minute", "remote_addr")
        .count()
        .groupBy("minute")
        .agg(
            F.sum("count").alias("request_count"),
            most_frequent("remote_addr", "count").alias("top_addr"),
            expr("max(IF(remote_addr IS NULL, 0, count))").alias("top_addr_count"),
        )
    )
    count = col("request_count")
    baseline_total = col("recent") - count
    return (
        with_trailing_sums(
            minute_stats, "minute", recent=("request_count", baseline_minutes + 1)
        )
        .filter(
            col("minute") >= requests.agg(F.min("minute")).scalar() + baseline_minutes
        )
        .filter(
            (count >= min_requests)
            & (count * baseline_minutes > baseline_total * factor)
        )
        .select(
            slot_start(col("minute"), MINUTE).alias("minute_start"),
            "request_count",
            (baseline_total / baseline_minutes).alias("baseline"),
            "top_addr",
            "top_addr_count",
        )
    )


def _with_minute(log: DataFrame) -> DataFrame:
    return log.filter(isnotnull("ts")).withColumn("minute", to_time_slot("ts", MINUTE))
