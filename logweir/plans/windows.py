"""Collector statistics over tumbling windows.

Aggregation runs in two stages. `pre_aggregate` counts a window's records per path and per client,
which distributes even a single hot window across the cluster; `summarize` reduces the partial
aggregates to one row per window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
)

from logweir.functions.columns import null_to_false
from logweir.functions.times import MIN_EPOCH_SECONDS, floor_time, add_seconds
from logweir.functions.windows import fields_with_defaults, status_class_flags
from logweir.operators.facets import split_facets
from logweir.operators.ordered import (
    SLICE,
    max_at_slice_end,
    max_at_slice_start,
    max_before,
    with_running_aggregates,
    get_shuffle_partitions,
)
from logweir.operators.ranking import most_frequent
from logweir.schemas import (
    ARRIVAL_ORDER,
    STATUS_CLASS_COLUMNS,
    WINDOW_STATS_SCHEMA,
    ColumnTypes,
)
from logweir.sources.workspace import checkpoint

WINDOW_SECONDS = 5

# A replay task buffers its rows in two sorts and two hash tables, so it needs smaller partitions.
_REPLAY_SPLIT_FACTOR = 4

PARTIAL_AGG_SCHEMA: ColumnTypes = {
    "path": "string",
    "client": "string",
    **dict.fromkeys(["n", *STATUS_CLASS_COLUMNS], "bigint"),
    **dict.fromkeys(["time_sum", "max_response_time", "min_response_time"], "double"),
}


def window_start(seconds: int | Column, time_col: str = "ts") -> Column:
    """Return a record's window start. Windows are aligned to year 1 so weeks begin on Monday."""
    return floor_time(time_col, seconds, MIN_EPOCH_SECONDS).alias("window_start")


def partial_agg_exprs() -> list[Column]:
    """Return the partial aggregate expressions for rows with the `fields_with_defaults` columns."""
    return [
        count("*").alias("n"),
        F.sum("response_time").alias("time_sum"),
        F.max("response_time").alias("max_response_time"),
        F.min("response_time").alias("min_response_time"),
        *[count_if(flag).alias(name) for name, flag in status_class_flags().items()],
    ]


def min_max_and_status_exprs() -> list[Column]:
    """Return expressions that merge partial max/min response times and status class counts."""
    return [
        F.max("max_response_time").alias("max_response_time"),
        F.min("min_response_time").alias("min_response_time"),
        *[F.sum(name).alias(name) for name in STATUS_CLASS_COLUMNS],
    ]


def pre_aggregate(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row of metrics per window and `path`, and one row per window and `client`."""
    facets = split_facets(
        records, keys, ["path", "status", "response_time"], ["client"]
    )
    return facets.groupBy(*keys, "path", "client").agg(*partial_agg_exprs())


def merge_partial_aggs(partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates that share the same window, path and client."""
    return partial_aggs.groupBy(*keys, "path", "client").agg(
        F.sum("n").alias("n"),
        F.sum("time_sum").alias("time_sum"),
        *min_max_and_status_exprs(),
    )


def summarize(
    partial_aggs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row of statistics per window, breaking `top_path` ties by ascending path."""
    total_requests = F.sum(when(isnotnull("path"), col("n")))
    return partial_aggs.groupBy(*keys).agg(
        total_requests.alias("total_requests"),
        (F.sum("time_sum") / total_requests).alias("avg_response_time"),
        *min_max_and_status_exprs(),
        count("client").alias("unique_ips"),
        most_frequent("path", "n").alias("top_path"),
        *extra_aggs,
    )


def summarize_cumulative(
    partial_aggs: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Compute each window's cumulative statistics after every `step_col` value that updated it.

    Counts never decrease, so the top path is the per-step top path with the highest running count
    so far. Partial aggregates are not replicated to later steps, and each window function
    partition holds one row per step.
    """
    facet_window = Window.partitionBy(*keys, "path", "client").orderBy(step_col)
    running_counts = partial_aggs.withColumns(
        {
            "reached": F.sum("n").over(facet_window),
            "is_new": row_number().over(facet_window) == 1,
        }
    )
    is_path = isnotnull("path")
    step_stats = running_counts.groupBy(*keys, step_col).agg(
        F.sum(when(is_path, col("n"))).alias("total_requests"),
        F.sum("time_sum").alias("time_sum"),
        *min_max_and_status_exprs(),
        count_if(col("is_new") & ~is_path).alias("unique_ips"),
        F.min(when(is_path, expr("struct(-reached AS fewer, path)"))).alias("best"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(step_col)
    count_cols = ["total_requests", *STATUS_CLASS_COLUMNS, "unique_ips"]
    return step_stats.select(
        *keys,
        step_col,
        *[F.sum(name).over(cumulative_window).alias(name) for name in count_cols],
        (
            F.sum("time_sum").over(cumulative_window)
            / F.sum(count_cols[0]).over(cumulative_window)
        ).alias("avg_response_time"),
        F.max("max_response_time").over(cumulative_window).alias("max_response_time"),
        F.min("min_response_time").over(cumulative_window).alias("min_response_time"),
        F.min("best").over(cumulative_window)["path"].alias("top_path"),
    )


def window_stats(log: DataFrame, sizes: Sequence[int] = (WINDOW_SECONDS,)) -> DataFrame:
    """Compute statistics for non-empty windows of each size (in seconds) in one scan of the log."""
    base_seconds = math.gcd(*sizes)
    records = log.filter(isnotnull("ts")).select(
        window_start(base_seconds), *fields_with_defaults()
    )
    keys = ["window_seconds", "window_start"]
    window_size = col("window_seconds")
    partial_aggs = pre_aggregate(records, ["window_start"]).withColumn(
        "window_seconds", explode(lit(sorted(set(sizes))))
    )
    if max(sizes) > base_seconds:
        rebucketed = partial_aggs.withColumn(
            "window_start", window_start(window_size, "window_start")
        )
        partial_aggs = merge_partial_aggs(rebucketed, keys)
    return (
        summarize(partial_aggs, keys)
        .withColumn("window_end", add_seconds("window_start", window_size))
        .select("window_seconds", *WINDOW_STATS_SCHEMA)
    )


def collector_window_replay(log: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Replay a collector that keeps one window open at a time and assigns late records to it.

    Each window is a contiguous run of its collector's arrivals, so it can be aggregated within its
    slice. Only windows that are open at a slice boundary need another shuffle.
    """
    records = log.filter(isnotnull("ts")).select(
        "collector",
        *ARRIVAL_ORDER,
        window_start(seconds).alias("own"),
        *fields_with_defaults(),
    )
    windowed = with_running_aggregates(
        records,
        ["collector"],
        ARRIVAL_ORDER,
        split=_REPLAY_SPLIT_FACTOR,
        keep_slice=True,
        open=max_before("own"),
        open_at_start=max_at_slice_start("own"),
        open_at_end=max_at_slice_end("own"),
    ).withColumns(
        {"window_start": greatest("own", "open"), "is_late": col("own") < col("open")}
    )
    is_split = null_to_false(expr("window_start IN (open_at_start, open_at_end)"))
    slice_summaries = checkpoint(
        _summarize_in_slices(windowed.withColumn("is_cut", is_split))
    )
    merged = _merge_split_windows(slice_summaries.filter("is_cut"))
    return merged.union(slice_summaries.filter("NOT is_cut").select(merged.columns))


def _summarize_in_slices(windowed: DataFrame) -> DataFrame:
    """Aggregate per window, or per slice and `cut_path` or `cut_client` for split windows."""
    # Window starts rarely tie, so using them as the leading sort key is fastest.
    keys = ["window_start", "collector", SLICE, "is_cut"]
    split_keys = {
        f"cut_{name}": when(col("is_cut"), col(name)) for name in ("path", "client")
    }
    # Floating-point summation order affects the last bit of the mean. Sort an unsplit window's
    # paths in the order that a shuffle by path would produce, to match split windows.
    partition_id = pmod(
        F.hash("collector", "window_start", "path"),
        lit(get_shuffle_partitions(windowed)),
    )
    partial_aggs = (
        split_facets(
            windowed, keys, ["path", "status", "response_time", "is_late"], ["client"]
        )
        .groupBy(*keys, "path", "client")
        .agg(*partial_agg_exprs(), count_if("is_late").alias("late_requests"))
        .withColumns(split_keys)
        .sortWithinPartitions(*keys, *split_keys, partition_id)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("late_requests", "time_sum")]
    return summarize(partial_aggs, [*keys, *split_keys], *sum_exprs).drop(
        SLICE, "max_response_time", "min_response_time", *STATUS_CLASS_COLUMNS
    )


def _merge_split_windows(slice_summaries: DataFrame) -> DataFrame:
    """Merge split windows, aggregating by path and client first to avoid skew from a hot window."""
    keys = ["collector", "window_start"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_requests", "late_requests")
    ]
    return (
        slice_summaries.groupBy(*keys, "cut_path", "cut_client")
        .agg(*sum_exprs, F.sum("time_sum").alias("time_sum"))
        .groupBy(*keys)
        .agg(
            *sum_exprs,
            (F.sum("time_sum") / F.sum("total_requests")).alias("avg_response_time"),
            count("cut_client").alias("unique_ips"),
            most_frequent("cut_path", "total_requests").alias("top_path"),
        )
    )
