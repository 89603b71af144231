"""Time-window aggregations over a stream of log records."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from logweir.functions.columns import null_to_false
from logweir.functions.numbers import finite_or_zero, floor_div
from logweir.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    MIN_EPOCH_SECONDS,
    add_seconds,
    to_time_slot,
    slot_start,
)
from logweir.functions.windows import fields_with_defaults
from logweir.plans import windows
from logweir.plans.estimates import client_sketch
from logweir.plans.snapshots import SNAPSHOT_SECONDS, panes_per_window
from logweir.plans.windows import WINDOW_SECONDS
from logweir.schemas import TABLE_SCHEMAS, WINDOW_STATS_SCHEMA
from logweir.sources.batch_tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    keep_all,
    merge_by_max,
)
from logweir.sources.periods import PERIOD_COLUMN, Periods, period_of, periods_after
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink

_PARTIAL_AGG_SCHEMA = {PERIOD_COLUMN: "bigint", **windows.PARTIAL_AGG_SCHEMA}

# A KLL sketch of this size retains about 3,000 values and has a rank error of about 0.3%.
_TIME_SKETCH_SIZE = 1_000


class TumblingWindows(StreamJob):
    """Upserts event-time window statistics into `windows`, including arbitrarily late records.

    Each batch writes partial aggregates per window, path and client to Parquet, then recomputes
    only the affected windows. There is no streaming state, and cost does not grow with history.
    """

    def __init__(
        self, spark: SparkSession, output: str, window_seconds: int = WINDOW_SECONDS
    ):
        super().__init__(spark, output)
        self.window_seconds = window_seconds
        self._tallies = MergeTable(
            spark, f"{output}/tallies", _PARTIAL_AGG_SCHEMA, keep_all
        )
        keep_latest = merge_by_max(["window_start"], "total_requests")
        self._windows = MergeTable(
            spark, f"{output}/windows", WINDOW_STATS_SCHEMA, keep_latest
        )

    def result(self) -> DataFrame:
        """Return the current `windows` table."""
        return self.windows()

    def windows(self) -> DataFrame:
        """Return statistics for every non-empty window so far, including open windows."""
        return self._windows.read()

    def figures(self) -> DataFrame:
        return self._windows.read_last_batch().orderBy(desc("window_start"))

    def sinks(self, stream: DataFrame) -> Sinks:
        window = period_of("ts", self.window_seconds, MIN_EPOCH_SECONDS)
        records_df = stream.filter(isnotnull("ts")).select(
            window, *fields_with_defaults()
        )
        return {"windows": foreach_batch_sink(records_df, self._update)}

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tallies.write(windows.pre_aggregate(batch_df, [PERIOD_COLUMN]), batch_id)
        partial_aggs_df = self._tallies.read_batch(batch_id)
        if batch_id > 0:
            affected_periods = Periods.of(partial_aggs_df, self.window_seconds)
            candidates_df = self._tallies.read(
                before=batch_id + 1, where=affected_periods.nearby()
            )
            affected_df = candidates_df.join(
                affected_periods.exactly(), PERIOD_COLUMN, "semi"
            )
            partial_aggs_df = windows.merge_partial_aggs(affected_df, [PERIOD_COLUMN])
        updated_df = _with_window_bounds(
            windows.summarize(partial_aggs_df, [PERIOD_COLUMN]), self.window_seconds
        )
        self._windows.write(updated_df, batch_id)


class ClosedWindows(StreamJob):
    """Appends each window to `windows` once, `wait_seconds` after it ends, and never updates it.

    Windows are closed by an arrival-time clock: the maximum `received_at`. Spark's watermark would
    track event time instead, so one future-dated record would close windows early and late records
    would be dropped. Here, late records and records without a timestamp go to `set_aside`.

    The clock does not advance until the whole backlog has been read, so results depend on neither
    file order nor how the source splits the backlog into batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = WINDOW_SECONDS,
        wait_seconds: int = MINUTE,
    ):
        super().__init__(spark, output)
        self.window_seconds = window_seconds
        self.wait_seconds = wait_seconds
        self.windows = AppendTable(spark, f"{output}/windows", WINDOW_STATS_SCHEMA)
        self.set_aside = AppendTable(
            spark, f"{output}/set_aside", TABLE_SCHEMAS["access_log"]
        )
        tick_agg_schema = {**_PARTIAL_AGG_SCHEMA, "tick": "bigint"}
        self._tallies = MergeTable(
            spark, f"{output}/tallies", tick_agg_schema, keep_all
        )
        self._latest = SnapshotTable(
            spark, f"{output}/latest_arrival", {"micros": "bigint"}
        )
        self._clock = SnapshotTable(spark, f"{output}/clock", {"micros": "bigint"})
        self._deadline = (
            col(PERIOD_COLUMN) + window_seconds + wait_seconds
        ) * MICROS_PER_SECOND
        self._in_backlog = False

    def result(self) -> DataFrame:
        """Return statistics for the closed windows."""
        return self.windows.read()

    def figures(self) -> DataFrame:
        return self.windows.read_last_batch().orderBy(desc("window_start"))

    def sinks(self, stream: DataFrame) -> Sinks:
        return {"windows": foreach_batch_sink(stream, self._add)}

    def start(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Drain the backlog, then process the stream in the background."""
        self.drain(stream)
        return super().start(stream, interval)

    def _launch(self, stream: DataFrame, **trigger: str | bool) -> None:
        self._in_backlog = "availableNow" in trigger
        super()._launch(stream, **trigger)
        if self._in_backlog:
            self._move_clock(self._latest.last_batch())

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_micros = greatest(
            unix_micros("received_at"), lit(self._reading(before=batch_id))
        )
        records_df = batch_df.select(
            "*", period_of("ts", self.window_seconds, MIN_EPOCH_SECONDS)
        )
        is_on_time = null_to_false(arrival_micros < self._deadline)
        self.set_aside.write(records_df.filter(~is_on_time), batch_id)
        on_time_df = records_df.filter(is_on_time).select(
            PERIOD_COLUMN, self._tick(arrival_micros), *fields_with_defaults()
        )
        self._tallies.write(
            windows.pre_aggregate(on_time_df, [PERIOD_COLUMN, "tick"]), batch_id
        )

        arrivals_df = self._latest.read(before=batch_id).union(
            batch_df.select(arrival_micros)
        )
        self._latest.write(arrivals_df.agg(F.max("micros").alias("micros")), batch_id)
        if not self._in_backlog:
            self._move_clock(batch_id)

    def _tick(self, arrival_micros: Column) -> Column:
        """Return the tick, in epoch microseconds, at which a record counts toward interim totals."""
        return self._deadline.alias("tick")

    def _move_clock(self, batch_id: int) -> None:
        # Persist the clock before the windows it closes, so an interrupted advance can be resumed.
        self._finish_move()
        if self._clock.last_batch() < batch_id:
            self._clock.write(self._latest.read_batch(batch_id), batch_id)
            self._finish_move()

    def _finish_move(self) -> None:
        if self.windows.last_batch() < (batch_id := self._clock.last_batch()):
            previous_micros = self._reading(before=batch_id)
            was_open = periods_after(
                previous_micros // MICROS_PER_SECOND
                - self.window_seconds
                - self.wait_seconds
            )
            partial_aggs_df = self._tallies.read(before=batch_id + 1, where=was_open)
            self._publish(
                partial_aggs_df,
                previous_micros,
                self._reading(before=batch_id + 1),
                batch_id,
            )

    def _publish(
        self, partial_aggs_df: DataFrame, before: int, now: int, batch_id: int
    ) -> None:
        """Write the windows closed by this clock advance. Subclasses write their output first."""
        closed_aggs_df = windows.merge_partial_aggs(
            partial_aggs_df.filter(self._deadline <= now), [PERIOD_COLUMN]
        )
        stats_df = windows.summarize(closed_aggs_df, [PERIOD_COLUMN])
        self.windows.write(_with_window_bounds(stats_df, self.window_seconds), batch_id)

    def _reading(self, before: int) -> int:
        clock_row = self._clock.read(before).dropna().first() if before else None
        return clock_row.micros if clock_row else MIN_EPOCH_SECONDS * MICROS_PER_SECOND


class WindowUpdates(ClosedWindows):
    """Periodically publishes running totals for open windows, then their final totals once.

    The timer ticks every `tick_seconds` of arrival time, so replaying a log produces the same
    updates as the live run. Each tick publishes the open windows that changed since the previous
    tick. A window stays open until `wait_seconds` after it ends, regardless of other windows.
    """

    default_interval = "1 second"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = WINDOW_SECONDS,
        wait_seconds: int = MINUTE,
        tick_seconds: int = 1,
    ):
        super().__init__(spark, output, window_seconds, wait_seconds)
        self.tick_seconds = tick_seconds
        schema = {"published_at": "timestamp", **WINDOW_STATS_SCHEMA}
        keep_latest = merge_by_max(["published_at", "window_start"], "total_requests")
        self.interim = MergeTable(spark, f"{output}/interim", schema, keep_latest)

    def result(self) -> DataFrame:
        """Return all updates. `is_open` is false only for a window's final update at its deadline."""
        deadline = add_seconds("window_end", self.wait_seconds).alias("published_at")
        final_df = self.windows.read().select(
            deadline, lit(False).alias("is_open"), *WINDOW_STATS_SCHEMA
        )
        return final_df.unionByName(
            self.interim.read().withColumn("is_open", lit(True))
        )

    def figures(self) -> DataFrame:
        return self.interim.read_last_batch().orderBy(desc("published_at"))

    def _tick(self, arrival_micros: Column) -> Column:
        interval_micros = self.tick_seconds * MICROS_PER_SECOND
        return (
            (floor_div(arrival_micros, interval_micros) + 1) * interval_micros
        ).alias("tick")

    def _publish(
        self, partial_aggs_df: DataFrame, before: int, now: int, batch_id: int
    ) -> None:
        tick = col("tick")
        cumulative_df = windows.summarize_cumulative(
            partial_aggs_df, [PERIOD_COLUMN], "tick"
        )
        updates_df = cumulative_df.filter((tick > before) & (tick < self._deadline))
        timestamped_df = updates_df.withColumn("published_at", timestamp_micros(tick))
        self.interim.write(
            _with_window_bounds(timestamped_df, self.window_seconds), batch_id
        )
        super()._publish(partial_aggs_df, before, now, batch_id)


def _with_window_bounds(stats_df: DataFrame, window_seconds: int) -> DataFrame:
    start, end = (
        timestamp_seconds(col(PERIOD_COLUMN) + offset) for offset in (0, window_seconds)
    )
    return stats_df.withColumns({"window_start": start, "window_end": end})


class SlidingEstimates(StreamJob):
    """Estimates distinct clients and p95 response time over sliding arrival-time windows.

    The streaming state and the `panes` table hold an exact count and two bounded-size sketches per
    slide. Each record therefore updates one row, and panes are merged into windows on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = SNAPSHOT_SECONDS,
        slide_seconds: int = MINUTE,
    ):
        super().__init__(spark, output)
        self.slide_seconds = slide_seconds
        self._reach = panes_per_window(window_seconds, slide_seconds) - 1
        schema = {
            "pane": "bigint",
            "n": "bigint",
            "clients": "binary",
            "times": "binary",
        }
        self._panes = MergeTable(
            spark, f"{output}/panes", schema, merge_by_max(["pane"], "n")
        )

    def result(self) -> DataFrame:
        """Return statistics for every non-empty window so far, including open windows."""
        slots = sequence(col("pane") - self._reach, "pane")
        response_time_sketch = kll_merge_agg_double("times", _TIME_SKETCH_SIZE)
        return (
            self._panes.read()
            .withColumn("slot", explode(slots))
            .groupBy(slot_start(col("slot"), self.slide_seconds).alias("window_start"))
            .agg(
                F.sum("n").alias("total_requests"),
                hll_sketch_estimate(hll_union_agg("clients")).alias("approx_ips"),
                kll_sketch_get_quantile_double(response_time_sketch, lit(0.95)).alias(
                    "approx_p95_rt"
                ),
            )
        )

    def sinks(self, stream: DataFrame) -> Sinks:
        response_time_sketch = kll_sketch_agg_double(
            finite_or_zero("response_time"), _TIME_SKETCH_SIZE
        )
        panes_df = stream.groupBy(
            to_time_slot("received_at", self.slide_seconds).alias("pane")
        ).agg(
            count("*").alias("n"),
            client_sketch().alias("clients"),
            response_time_sketch.alias("times"),
        )
        return {"panes": foreach_batch_sink(panes_df, self._panes.write)}
