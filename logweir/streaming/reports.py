"""Incremental merging of the collectors' window reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logweir.plans import reports
from logweir.schemas import STATUS_CLASS_COLUMNS
from logweir.sources.batch_tables import MergeTable
from logweir.sources.workspace import cached
from logweir.streaming.ledger import PositionLedger
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink

_WINDOW_KEY_SCHEMA = {"window_start": "timestamp", "window_end": "timestamp"}


class ReportMerger(StreamJob):
    """Deduplicates partial reports from all collectors and merges them into one row per window."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = {
            **_WINDOW_KEY_SCHEMA,
            **reports.MERGEABLE_METRICS,
            "avg_response_time": "double",
            "leader": "struct<total_requests:bigint,earliness:bigint,top_path:string>",
        }
        self._windows = MergeTable(spark, f"{output}/windows", schema, _merge)
        self._ledger = PositionLedger(
            spark, f"{output}/delivered", {"report_id": "bigint"}, "published_at"
        )

    def result(self) -> DataFrame:
        """Return the merged metrics; `leading_path` is the top path of the window's largest report."""
        return self._windows.read().select(
            *_WINDOW_KEY_SCHEMA,
            "report_count",
            "total_requests",
            *STATUS_CLASS_COLUMNS,
            *reports.RESPONSE_TIME_COLUMNS,
            col("leader.top_path").alias("leading_path"),
        )

    def sinks(self, stream_df: DataFrame) -> Sinks:
        return {"windows": foreach_batch_sink(stream_df, self._add)}

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Bitwise NOT reverses the ID order, so ties are broken by the smallest report ID.
        leader = expr("struct(total_requests, ~report_id AS earliness, top_path)")
        with cached(self._ledger.unseen(batch_df, batch_df, batch_id)) as new_df:
            parts = reports.with_mergeable_metrics(new_df).withColumn("leader", leader)
            self._windows.write(_merge(parts), batch_id)
            self._ledger.record(new_df, batch_id)


def _merge(parts: DataFrame) -> DataFrame:
    return reports.merge_metrics(
        parts, list(_WINDOW_KEY_SCHEMA), F.max("leader").alias("leader")
    )
