"""Monitoring jobs that maintain snapshots of the last few minutes of the entry topic."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, timestamp_seconds

from logweir.functions.times import add_seconds
from logweir.operators.joins import broadcast_if_small
from logweir.plans import snapshots
from logweir.plans.snapshots import SNAPSHOT_SECONDS, PARTIAL_AGG_SCHEMA
from logweir.schemas import RECORD_SCHEMA, SNAPSHOT_SCHEMA, to_ddl
from logweir.sources.batch_tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    keep_all,
    merge_by_max,
)
from logweir.sources.messages import KIND_ENTRY, ENTRY_TOPIC, KIND_JUNK, filter_by_kind
from logweir.sources.periods import PERIOD_COLUMN, Periods, period_of
from logweir.sources.tables import stream_parquet
from logweir.sources.workspace import checkpoint
from logweir.streaming.consumers import RAW_MESSAGE_SCHEMA, Consumer

_MONITORED_SCHEMA = {
    name: RECORD_SCHEMA[name] for name in ("request", "status", "response_time")
}


class Monitor(Consumer):
    """Maintains `snapshots` for each sliding window over `sent_at`; quarantines malformed messages.

    Messages are pre-aggregated into panes of one slide interval. A batch recomputes only the
    windows covering the panes it updated, so a late message affects only the windows it falls in.
    """

    decoded_columns = _MONITORED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str = ENTRY_TOPIC,
        window_seconds: int = SNAPSHOT_SECONDS,
        slide_seconds: int = 10,
    ):
        super().__init__(spark, output, topic)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        self._reach = snapshots.panes_per_window(window_seconds, slide_seconds) - 1
        self.snapshots = MergeTable(
            spark,
            f"{output}/snapshots",
            {"window_start": "timestamp", "window_end": "timestamp", **SNAPSHOT_SCHEMA},
            merge_by_max(["window_start"], "total_requests"),
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", RAW_MESSAGE_SCHEMA)
        self._panes = MergeTable(
            spark,
            f"{output}/panes",
            {PERIOD_COLUMN: "bigint", **PARTIAL_AGG_SCHEMA},
            keep_all,
        )

    def result(self) -> DataFrame:
        """Return the snapshot of every non-empty window."""
        return self.snapshots.read()

    def figures(self) -> DataFrame:
        # Skip the newest, partial windows; the one that ends with the latest pane is complete.
        return (
            self.snapshots.read_last_batch()
            .orderBy(desc("window_start"))
            .offset(self._reach)
        )

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(filter_by_kind(decoded_df, KIND_JUNK), batch_id)
        entries_df = filter_by_kind(decoded_df, KIND_ENTRY).select(
            "*", period_of("sent_at", self.slide_seconds)
        )
        self._panes.write(snapshots.pre_aggregate(entries_df, PERIOD_COLUMN), batch_id)

        pane_index = expr(f"{PERIOD_COLUMN} div {self.slide_seconds}")
        partial_aggs_df = self._panes.read_batch(batch_id)
        affected_windows_df = None
        if batch_id > 0:
            batch_periods = Periods.of(partial_aggs_df, self.slide_seconds)
            affected_windows_df = (
                batch_periods.widened(self._reach, 0)
                .exactly()
                .select(pane_index.alias("slot"))
            )
            required_periods = batch_periods.widened(self._reach, self._reach)
            stored_df = self._panes.read(
                before=batch_id + 1, where=required_periods.nearby()
            )
            partial_aggs_df = checkpoint(
                stored_df.join(required_periods.exactly(), PERIOD_COLUMN, "semi")
            )
        panes_df = partial_aggs_df.withColumn("pane", pane_index)
        self.snapshots.write(
            snapshots.sliding_snapshots(
                panes_df, self.window_seconds, self.slide_seconds, affected_windows_df
            ),
            batch_id,
        )


class LiveTail(Consumer):
    """Appends a snapshot of the trailing wall-clock window to `reports` for each batch of entries.

    Messages are windowed by processing time, not event time. To replay a stored topic, pass
    `clock=None`: `sent_at` is then used as the read time, and its maximum as the current time.
    """

    decoded_columns = _MONITORED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str = ENTRY_TOPIC,
        window_seconds: int = SNAPSHOT_SECONDS,
        clock: Callable[[], float] | None = time.time,
    ):
        super().__init__(spark, output, topic)
        self.window_seconds = window_seconds
        self._clock = clock
        self.reports = AppendTable(
            spark, f"{output}/reports", {"reported_at": "timestamp", **SNAPSHOT_SCHEMA}
        )
        self._recent = SnapshotTable(
            spark, f"{output}/recent", {"read_at": "timestamp", **PARTIAL_AGG_SCHEMA}
        )

    def result(self) -> DataFrame:
        """Return all reports written so far."""
        return self.reports.read()

    def figures(self) -> DataFrame:
        return self.reports.read_last_batch()

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        read_at = (
            timestamp_seconds(lit(self._clock())) if self._clock else col("sent_at")
        )
        entries_df = filter_by_kind(decoded_df, KIND_ENTRY).withColumn(
            "read_at", read_at
        )
        if entries_df.isEmpty():
            return
        previous_df = self._recent.read(before=batch_id)
        read_times_df = entries_df.select("read_at").union(
            previous_df.select("read_at")
        )
        now = read_at if self._clock else read_times_df.agg(F.max("read_at")).scalar()

        partial_aggs_df = snapshots.pre_aggregate(entries_df, "read_at").unionByName(
            previous_df
        )
        is_recent = add_seconds("read_at", self.window_seconds) >= now
        self._recent.write(partial_aggs_df.filter(is_recent), batch_id)
        report_df = snapshots.overall_snapshot(self._recent.read_batch(batch_id))
        self.reports.write(report_df.withColumn("reported_at", now), batch_id)


def stream_from_latest(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Stream a file-backed topic from its latest offsets, skipping existing messages.

    `Kafka.subscribe` does this automatically.
    """
    partition_keys = ["topic", "partition_no"]
    existing_df = spark.read.schema(to_ddl(RAW_MESSAGE_SCHEMA)).parquet(
        topic_dir, recursiveFileLookup=True
    )
    max_offsets_df = checkpoint(
        existing_df.groupBy(*partition_keys).agg(
            F.max("msg_offset").alias("last_present")
        )
    )
    return (
        stream_parquet(spark, topic_dir, RAW_MESSAGE_SCHEMA)
        .join(broadcast_if_small(max_offsets_df), partition_keys, "left")
        .filter("last_present IS NULL OR msg_offset > last_present")
        .drop("last_present")
    )
