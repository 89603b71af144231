"""Exact statistics over each record's trailing time frame.

A record *enters* the frame when it arrives and *leaves* a fixed time later. These events are
partitioned into slices of bounded size, and one task sweeps each slice. The task receives a record
only once, even if both its events fall in the slice. Under heavy traffic a frame is far larger than
a slice, so it cannot be sent to the task in full. Spark therefore pre-aggregates the *carryover*
records, which stay in the frame for the whole slice, to only what the sweep may need:

- their count per status;
- their count for each path that has an event in the slice, and for the most frequent other path;
- their response times near the percentile, which each of the slice's own records shifts by at
  most one rank.
"""

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from logweir.functions.times import MICROS_PER_SECOND
from logweir.operators import spans, sweep
from logweir.operators.facets import split_facets
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import SLICE, deal_slices
from logweir.schemas import ARRIVAL_ORDER, SNAPSHOT_SCHEMA, to_ddl
from logweir.sources.tables import empty_table
from logweir.sources.workspace import checkpoint

# Pickle the sweep module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sweep)

EVENT_ORDER = ("tick", "entry_id")

# Sweeping this many events takes a few hundred megabytes of memory.
MAX_SLICE_EVENTS = 200_000

# Slices are sized in chunks of records. More chunks pack slices more fully, but enlarge the
# chunk range table.
_CHUNKS_PER_SLICE = 8

_CARRYOVER_SCHEMA = {
    SLICE: "int",
    "status": "int",
    "path": "string",
    "response_time": "double",
    "n": "bigint",
    "below": "bigint",
    "value_sum": "double",
}


def build_frame_events(records: DataFrame, micros: int) -> DataFrame:
    """Emit two events per record: an entry (`enters`) on arrival and an exit `micros` later."""
    # Ticks are half microseconds, so an exit sorts after the arrivals in the same microsecond
    # and before those in the next.
    tick = expr(f"2 * unix_micros(received_at) + IF(enters, 0, {2 * micros + 1})")
    return records.selectExpr("*", "explode(array(true, false)) AS enters").withColumn(
        "tick", tick
    )


def trailing_snapshots(
    records: DataFrame, seconds: int, slice_events: int = MAX_SLICE_EVENTS
) -> DataFrame:
    """Compute a snapshot per record, covering it and those that arrived up to `seconds` earlier.

    `records` must have a unique `entry_id`, non-null `received_at`, `status` and `path`, and a
    finite, non-null `response_time`. Arrival order is `received_at`, then `entry_id`.
    """
    projected = records.select(*ARRIVAL_ORDER, "status", "path", "response_time")
    micros = seconds * MICROS_PER_SECOND
    events, chunk_ranges = _slice_events(projected, micros, slice_events)
    rows = events.unionByName(
        _summarize_carryover(events, chunk_ranges), allowMissingColumns=True
    )
    schema = to_ddl({"entry_id": "bigint", **SNAPSHOT_SCHEMA})
    return (
        deal_slices(rows.drop("enters_in", "leaves_in"))
        .groupBy(SLICE)
        .applyInArrow(
            lambda slice_rows: sweep.compute_slice_snapshots(slice_rows, micros), schema
        )
    )


def _slice_events(
    records: DataFrame, micros: int, size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each record to its entry slice, and also to its exit slice if that differs.

    A slice has at most `size` events. Return the events and the output of `_build_chunk_ranges`.
    """
    ordered = records.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(
        *ARRIVAL_ORDER
    )
    numbered = checkpoint(ordered.withColumn("serial", monotonically_increasing_id()))
    # A slice holds the chunks that start in it, plus the remainder of one that started earlier.
    chunk_size = max(size // (_CHUNKS_PER_SLICE + 1), 1)
    # A chunk's ID is its first serial. A serial's low 33 bits are the row index in its partition.
    chunked = numbered.withColumn(
        "chunk", expr(f"serial - serial % {2**33} % {chunk_size}")
    )
    chunk_ranges = checkpoint(
        _build_chunk_ranges(chunked.filter("serial = chunk"), micros)
    )

    arrival = expr("struct(2 * unix_micros(received_at) AS tick, serial)")
    in_range = (arrival >= col("since")) & (isnull("until") | (arrival < col("until")))
    entry_flags = expr("IF(enters_in = leaves_in, array(true), array(true, false))")
    events = (
        chunked.join(broadcast_if_small(chunk_ranges), "chunk")
        .filter(in_range)
        .select(*records.columns, "enters_in", "leaves_in")
        .withColumn("enters", explode(entry_flags))
        .withColumn(SLICE, expr("IF(enters, enters_in, leaves_in)"))
    )
    return events, chunk_ranges


def _build_chunk_ranges(chunk_starts: DataFrame, micros: int) -> DataFrame:
    """Split each `chunk` into ranges of records that share an entry slice and an exit slice.

    Only the events of each chunk's first record are sorted, and a new slice starts every
    `_CHUNKS_PER_SLICE` of them. Records leave in the order they entered, so each slice boundary
    splits the arrivals twice: at its own tick for entries, and one frame earlier for exits.
    """
    event_index = row_number().over(Window.orderBy("tick", "serial")) - 1
    chunk_events = (
        build_frame_events(chunk_starts, micros)
        .withColumn("number", event_index)
        .withColumn(SLICE, expr(f"int(number div {_CHUNKS_PER_SLICE})"))
    )
    split_points = (
        f"stack(2, tick, true, tick - {2 * micros + 1}, false) AS (tick, by_entry)"
    )
    bounds = (
        chunk_events.selectExpr("serial", "enters", "number", SLICE, split_points)
        .withColumn("chunk", expr("IF(enters AND by_entry, serial, NULL)"))
        .filter(f"chunk IS NOT NULL OR number % {_CHUNKS_PER_SLICE} = 0")
        .withColumn("since", struct("tick", "serial"))
    )
    by_arrival = Window.orderBy("since")
    return bounds.select(
        "since",
        lead("since").over(by_arrival).alias("until"),
        F.max("chunk").over(by_arrival).alias("chunk"),
        expr(f"max(IF(by_entry, {SLICE}, NULL))").over(by_arrival).alias("enters_in"),
        expr(f"max(IF(by_entry, NULL, {SLICE}))").over(by_arrival).alias("leaves_in"),
    )


def _carryover_spans(df: DataFrame) -> DataFrame:
    """Keep the records or ranges that stay in the frame for a whole slice, with their slot span."""
    span = {"first_slot": col("enters_in") + 1, "last_slot": col("leaves_in") - 1}
    return df.withColumns(span).filter("first_slot <= last_slot")


def _summarize_carryover(events: DataFrame, chunk_ranges: DataFrame) -> DataFrame:
    """Aggregate carryover records per slice. Each kind of summary leaves unused columns null."""
    if _carryover_spans(chunk_ranges).isEmpty():
        return empty_table(events.sparkSession, _CARRYOVER_SCHEMA)

    carryover = _carryover_spans(events.filter("enters"))
    facets = split_facets(
        carryover, spans.SPAN_COLUMNS, ["status"], ["path"], ["response_time"]
    )
    facet_counts = checkpoint(
        facets.groupBy(*facets.columns).agg(count("*").alias("n"))
    )

    def select_spans(field: str) -> DataFrame:
        return facet_counts.filter(isnotnull(field)).select(
            *spans.SPAN_COLUMNS, field, "n"
        )

    time_spans = select_spans("response_time")
    slice_sizes = events.groupBy(col(SLICE).alias("slot")).agg(
        count("*").alias("events")
    )
    totals = checkpoint(spans.add_slot_totals(time_spans, "response_time", slice_sizes))
    parts = [
        totals,
        spans.explode_slots(spans.merge_span_counts(select_spans("status"), "status")),
        _top_path_candidates(events, select_spans("path")),
        spans.values_at_ranks(
            time_spans, "response_time", _percentile_rank_bounds(totals)
        ),
    ]
    summary = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    return summary.withColumnRenamed("slot", SLICE).select(*_CARRYOVER_SCHEMA)


def _top_path_candidates(events: DataFrame, path_spans: DataFrame) -> DataFrame:
    # A zero-count span forces a separate run for a path in each slice where it has an event.
    active = events.select(
        *[col(SLICE).alias(bound) for bound in spans.SPAN_COLUMNS], "path"
    ).distinct()
    runs = spans.merge_span_counts(
        path_spans.unionByName(active.withColumn("n", lit(0))), "path"
    )
    top_inactive = spans.top_key_per_slot(runs.filter("first_slot < last_slot"), "path")
    return spans.explode_slots(runs.filter("first_slot = last_slot")).unionByName(
        top_inactive
    )


def _percentile_rank_bounds(totals: DataFrame) -> DataFrame:
    rank = f"n * {sweep.PERCENTILE} div 100"
    return totals.selectExpr(
        "slot", f"{rank} - events AS low_rank", f"{rank} + events AS high_rank"
    )
