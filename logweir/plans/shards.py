"""Shards: named groups of paths, each assigned to one collector worker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from logweir.functions.paths import strict_path
from logweir.functions.statuses import is_server_error
from logweir.functions.times import HOUR, floor_time
from logweir.functions.validation import mean_valid_response_time
from logweir.operators.joins import broadcast_if_small


def with_shard(log: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the `shard_id` and `worker_id` for each row's path to a batch or streaming DataFrame.

    A path listed by several shards is assigned the lowest shard ID; an unlisted path gets nulls.
    """
    shard_lookup = (
        _explode_shard_paths(shards)
        .groupBy("path")
        .agg(F.min(struct("shard_id", "worker_id")).alias("owner"))
        .select("path", "owner.*")
    )
    return log.withColumn("path", strict_path()).join(
        broadcast_if_small(shard_lookup), "path", "left"
    )


def shard_traffic(log: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute hourly requests, load share, clients, server errors and mean latency per shard."""
    request_count = count("*")
    return (
        with_shard(log.filter(isnotnull("ts")), shards)
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy("hour_start", "shard_id")
        .agg(
            request_count.alias("request_count"),
            (
                request_count
                / F.sum(request_count).over(Window.partitionBy("hour_start"))
            ).alias("load_share"),
            count_distinct("remote_addr").alias("unique_ips"),
            count_if(is_server_error()).alias("server_errors"),
            mean_valid_response_time().alias("avg_response_time"),
        )
    )


def shard_map_audit(log: DataFrame, shards: DataFrame) -> DataFrame:
    """Classify every requested or listed path as `unlisted`, `contested`, `unused` or `ok`."""
    requested_paths = log.groupBy(strict_path().alias("path")).agg(
        count("*").alias("request_count")
    )
    listed_paths = (
        _explode_shard_paths(shards)
        .groupBy("path")
        .agg(collect_set("shard_id").alias("shard_ids"))
    )
    finding = (
        when(size("shard_ids") == 0, "unlisted")
        .when(size("shard_ids") > 1, "contested")
        .when(col("request_count") == 0, "unused")
        .otherwise("ok")
    )
    return (
        requested_paths.join(listed_paths, "path", "full")
        .fillna({"request_count": 0})
        .withColumn("shard_ids", sort_array(coalesce("shard_ids", array())))
        .withColumn("finding", finding)
    )


def _explode_shard_paths(shards: DataFrame) -> DataFrame:
    shard_paths = shards.select("shard_id", "worker_id", explode("paths").alias("path"))
    return shard_paths.filter(isnotnull("path"))
