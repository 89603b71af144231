"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    unix_seconds,
    when,
    xxhash64,
)

from logweir.functions.paths import lenient_path
from logweir.functions.statuses import range_class
from logweir.functions.times import DAY, HOUR, floor_time, utc_date
from logweir.functions.validation import is_valid_status, is_valid_response_time
from logweir.plans.clients import filter_client_requests
from logweir.plans.shards import with_shard

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_CLIENT_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1/2000.
PERCENTILE_ACCURACY = 2_000


def client_sketch() -> Column:
    """Aggregate the non-null client addresses into a HyperLogLog sketch."""
    # Hash first because the sketch skips empty strings, which count as addresses here.
    client_hash = when(isnotnull("remote_addr"), xxhash64("remote_addr"))
    return hll_sketch_agg(client_hash, _CLIENT_SKETCH_BITS)


def hourly_client_sketches(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the exact `request_count` and a client `sketch` for each hour."""
    return (
        filter_client_requests(log)
        .groupBy(*extra_keys, floor_time("ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("request_count"), client_sketch().alias("sketch"))
    )


def clients_by_period(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct clients at the `hour`, `day` and `all` grains."""
    grain = when(isnotnull("hour_start"), "hour").when(isnotnull("day_start"), "day")
    return (
        sketches.withColumn("day_start", floor_time("hour_start", DAY))
        .rollup("day_start", "hour_start")
        .agg(
            F.sum("request_count").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ips"),
        )
        .select(
            grain.otherwise("all").alias("grain"),
            coalesce("hour_start", "day_start").alias("period_start"),
            "request_count",
            "approx_ips",
        )
    )


def rolling_clients(log: DataFrame, shards: DataFrame, hours: int = 24) -> DataFrame:
    """Count requests and estimate distinct clients over the trailing `hours`.

    Return one row per shard and hour with traffic.
    """
    trailing_window = (
        Window.partitionBy("shard_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-(hours - 1) * HOUR, 0)
    )
    return hourly_client_sketches(with_shard(log, shards), "shard_id").select(
        "shard_id",
        "hour_start",
        F.sum("request_count").over(trailing_window).alias("request_count"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "approx_ips"
        ),
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 response time per day and status class."""
    percents = (50, 95, 99)
    quantiles = percentile_approx(
        "response_time", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return (
        log.filter(isnotnull("ts") & is_valid_status() & is_valid_response_time())
        .groupBy(utc_date("ts").alias("log_date"), range_class().alias("status_group"))
        .agg(
            count("*").alias("request_count"),
            *[
                quantiles[index].alias(f"p{percent}_rt")
                for index, percent in enumerate(percents)
            ],
        )
    )


def frequent_paths(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the paths with at least `min_share` of each day's requests, using a Misra-Gries sketch.

    The count error is at most `min_share / 10` of the day's requests. There are no false
    negatives, but paths just below the threshold may be included.
    """
    max_error = min_share / 10
    cutoff_share = min_share - max_error
    # A sketch with m counters has an error of at most 3.5 / m of the total row count.
    top_k = f"approx_top_k(path, {math.ceil(2 / cutoff_share)}, {math.ceil(3.5 / max_error)})"
    return (
        log.filter(isnotnull("ts"))
        .withColumn("path", lenient_path())
        .groupBy(utc_date("ts").alias("log_date"))
        .agg(count("*").alias("day_requests"), expr(top_k).alias("top"))
        .select("log_date", inline("top").alias("path", "approx_count"), "day_requests")
        .filter(col("approx_count") >= cutoff_share * col("day_requests"))
    )
