"""Traffic monitoring snapshots: status counts, top path, and mean and exact p95 response time.

Snapshots are computed over a whole table, sliding windows, or each record's trailing window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from logweir.functions.numbers import finite_or_zero
from logweir.functions.paths import lenient_path
from logweir.functions.statuses import status_counts
from logweir.functions.times import MINUTE, slot_start
from logweir.operators import percentiles, spans
from logweir.operators.facets import split_facets
from logweir.operators.ordered import SLICE, assign_slices
from logweir.operators.ranking import most_frequent
from logweir.operators.trailing import MAX_SLICE_EVENTS, trailing_snapshots
from logweir.schemas import ARRIVAL_ORDER, SNAPSHOT_SCHEMA, ColumnTypes
from logweir.sources.workspace import checkpoint

SNAPSHOT_SECONDS = 5 * MINUTE

# Each partial aggregate row holds the record count for a single status, path or response time.
PARTIAL_AGG_SCHEMA: ColumnTypes = {
    "status": "int",
    "path": "string",
    "response_time": "double",
    "n": "bigint",
}


def monitored_fields() -> list[Column]:
    """Return `status`, `path` and `response_time` columns with the monitor's defaults applied."""
    return [
        coalesce("status", lit(0)).alias("status"),
        lenient_path().alias("path"),
        finite_or_zero("response_time").alias("response_time"),
    ]


def pre_aggregate(records: DataFrame, *keys: str) -> DataFrame:
    """Count records separately by status, path and response time within each group of `keys`."""
    projected = records.select(*keys, *monitored_fields())
    facets = split_facets(projected, keys, ["status"], ["path"], ["response_time"])
    return facets.groupBy(*facets.columns).agg(count("*").alias("n"))


def traffic_overview(log: DataFrame) -> DataFrame:
    """Compute the `overall_snapshot` of a whole log, scanning the log only once."""
    return overall_snapshot(checkpoint(pre_aggregate(log)))


def overall_snapshot(partial_aggs: DataFrame) -> DataFrame:
    """Merge all partial aggregates into one snapshot, with the top status and distinct path count.

    For empty input, counts and response times are 0 and the top path is `/`. The input is scanned
    three times, so it should be materialized.
    """

    def count_by(column: str) -> DataFrame:
        return (
            partial_aggs.filter(isnotnull(column))
            .groupBy(column)
            .agg(F.sum("n").alias("n"))
        )

    status_stats = count_by("status").agg(
        F.sum("n").alias("total_requests"),
        status_counts("n").alias("status_distribution"),
        most_frequent("status", "n").alias("top_status"),
        F.max("n").alias("top_status_count"),
    )
    path_stats = count_by("path").agg(
        most_frequent("path", "n").alias("top_path"),
        F.max("n").alias("top_path_count"),
        count("*").alias("unique_paths"),
    )
    latency_stats = percentiles.rank_value_counts(
        count_by("response_time").toDF("value", "copies"), []
    ).agg(
        percentiles.mean().alias("avg_response_time"),
        percentiles.nearest_rank(95).alias("p95_response_time"),
    )
    return (
        status_stats.withColumn("paths", path_stats.select(struct("*")).scalar())
        .withColumn("times", latency_stats.select(struct("*")).scalar())
        .select("*", "paths.*", "times.*")
        .select(*SNAPSHOT_SCHEMA, "top_status", "top_status_count", "unique_paths")
        .fillna(0)
        .fillna("/")
    )


def sliding_snapshots(
    partial_aggs: DataFrame,
    seconds: int,
    slide_seconds: int,
    slot_filter: DataFrame | None = None,
) -> DataFrame:
    """Compute a snapshot per non-empty sliding window, limited to slots in `slot_filter` if given.

    `partial_aggs` is keyed by `pane` and should be materialized. Panes and windows are both indexed
    by `to_time_slot(.., slide_seconds)`. Response times are bucketed into equal-frequency slices.
    One pass counts statuses, paths and slices per window, which also identifies the slice containing
    the percentile; only the response times in that slice are then looked up and sorted.
    """
    num_panes = panes_per_window(seconds, slide_seconds)
    pane_spans = partial_aggs.selectExpr(
        f"pane - {num_panes - 1} AS first_slot",
        "pane AS last_slot",
        *PARTIAL_AGG_SCHEMA,
    )
    is_latency = isnotnull("response_time")
    latencies = assign_slices(
        pane_spans.filter(is_latency).drop("status", "path"), ["response_time"]
    )

    span_counts = pane_spans.filter(~is_latency).unionByName(
        latencies, allowMissingColumns=True
    )
    # Sum per pane: adding then subtracting a huge value in a running sum leaves a rounding error.
    latency_sums = latencies.selectExpr(
        *spans.SPAN_COLUMNS, "response_time * n AS time_sum"
    )
    top_path = F.min(when(isnotnull("path"), expr("struct(-n AS fewer, path)")))
    slots = spans.explode_slots(
        spans.merge_span_counts(span_counts, "status", "path", SLICE)
        .unionByName(latency_sums, allowMissingColumns=True)
        .groupBy(*spans.SPAN_COLUMNS, "status", SLICE)
        .agg(
            F.max("n").alias("n"),
            F.sum("time_sum").alias("time_sum"),
            top_path.alias("leader"),
        )
    )
    summaries = _summarize_slots(
        slots if slot_filter is None else slots.join(slot_filter, "slot", "semi")
    )
    return _with_percentile(summaries, latencies, num_panes).select(
        slot_start(col("slot"), slide_seconds).alias("window_start"),
        slot_start(col("slot") + num_panes, slide_seconds).alias("window_end"),
        *SNAPSHOT_SCHEMA,
    )


def _summarize_slots(slots: DataFrame) -> DataFrame:
    """Compute each slot's `summary`, the slice containing its p95, and the `rank` in that slice."""

    def collect_counts(key: str) -> Column:
        pair = expr(f"IF({key} IS NULL, NULL, struct({key}, n AS count))")
        return sort_array(collect_list(pair))

    def locate_rank(acc: Column, bucket: Column) -> Column:
        matched = struct(bucket[SLICE].alias(SLICE), acc["rank"].alias("rank"))
        remaining = acc.withField("rank", acc["rank"] - bucket["count"])
        next_acc = when(acc["rank"] < bucket["count"], matched).otherwise(remaining)
        return when(acc[SLICE].isNull(), next_acc).otherwise(acc)

    total_requests = expr("sum(IF(status IS NULL, 0, n))")
    p95_rank = call_function("div", total_requests * 95, lit(100))
    initial_acc = struct(lit(None).cast("int").alias(SLICE), p95_rank.alias("rank"))
    summary = struct(
        total_requests.alias("total_requests"),
        collect_counts("status").alias("status_distribution"),
        F.min("leader")["path"].alias("top_path"),
        (-F.min("leader")["fewer"]).alias("top_path_count"),
        (F.sum("time_sum") / total_requests).alias("avg_response_time"),
    )
    return (
        slots.groupBy("slot")
        .agg(
            summary.alias("summary"),
            aggregate(collect_counts(SLICE), initial_acc, locate_rank).alias("place"),
        )
        .select("slot", "summary", "place.*")
    )


def _with_percentile(
    summaries: DataFrame, latencies: DataFrame, num_panes: int
) -> DataFrame:
    """Add the p95 by joining each slot's panes to the response times in its percentile slice.

    The summary is kept on only one pane per slot to avoid duplicating it across panes.
    """
    slot_panes = summaries.selectExpr(
        "*", f"explode(sequence(slot, slot + {num_panes - 1})) AS last_slot"
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("slot").orderBy("response_time")
    )
    return (
        slot_panes.withColumn("summary", expr("IF(last_slot = slot, summary, NULL)"))
        .join(latencies, ["last_slot", SLICE], "left")
        .filter("n IS NOT NULL OR summary IS NOT NULL")
        .withColumn("reached", cumulative_count)
        .groupBy("slot")
        .agg(
            first("summary", ignorenulls=True).alias("summary"),
            expr("min(IF(reached > rank, response_time, NULL)) AS p95_response_time"),
        )
        .select("slot", "summary.*", "p95_response_time")
    )


def panes_per_window(seconds: int, slide_seconds: int) -> int:
    """Return the number of slide intervals in one window."""
    if seconds <= 0 or slide_seconds <= 0 or seconds % slide_seconds:
        raise ValueError("The window length must be a positive multiple of the slide.")
    return seconds // slide_seconds


def trailing_window_stats(
    log: DataFrame,
    seconds: int = SNAPSHOT_SECONDS,
    slice_events: int = MAX_SLICE_EVENTS,
) -> DataFrame:
    """Compute a snapshot as of each record's arrival, over a trailing window of `seconds`."""
    records = log.select(*ARRIVAL_ORDER, *monitored_fields())
    return trailing_snapshots(records, seconds, slice_events)
