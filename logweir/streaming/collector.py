"""Collector jobs that ingest the record stream and write it to files and Kafka topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, url_encode

from logweir.plans.shards import with_shard
from logweir.plans.windows import WINDOW_SECONDS
from logweir.sources.jsonl import read_written_records, record_sink
from logweir.sources.kafka import Kafka
from logweir.sources.messages import (
    ENTRY_TOPIC,
    STATS_TOPIC,
    encode_entries,
    encode_stats,
)
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink
from logweir.streaming.windows import TumblingWindows


class FileCollector(StreamJob):
    """Writes each record exactly once as a JSON line to the `lines` folder."""

    def sinks(self, stream: DataFrame) -> Sinks:
        return {"lines": record_sink(stream, f"{self.output}/lines")}

    def result(self) -> DataFrame:
        """Return the records in the output files."""
        return read_written_records(self.spark, f"{self.output}/lines")


class PublishingWindows(TumblingWindows):
    """Tumbling window aggregation that also publishes to Kafka.

    Each window update is published to the statistics topic with the window's running totals, so
    the message with the highest request count supersedes the others. The broker defaults to the
    one in the environment. If there is none, the job runs with publishing disabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = WINDOW_SECONDS,
        topic: str = ENTRY_TOPIC,
        stats_topic: str = STATS_TOPIC,
        kafka: Kafka | None = None,
    ):
        super().__init__(spark, output, window_seconds)
        self.topic = topic
        self.stats_topic = stats_topic
        self.kafka = kafka or Kafka.from_environment()

    def entry_sinks(self, records: DataFrame) -> Sinks:
        """Return the sink that publishes records to the entry topic, if Kafka is enabled."""
        if not self.kafka.enabled:
            return {}
        entries = encode_entries(records, topic=self.topic)
        return {
            "entries": foreach_batch_sink(
                entries, lambda batch_df, _: self.kafka.send(batch_df)
            )
        }

    def _update(self, counts_df: DataFrame, batch_id: int) -> None:
        super()._update(counts_df, batch_id)
        if self.kafka.enabled:
            updated_windows = self._windows.read_batch(batch_id)
            self.kafka.send(encode_stats(updated_windows, topic=self.stats_topic))


class Collector(PublishingWindows):
    """Fans records out to the `lines` folder, the entry topic and the window statistics.

    If no broker is configured, the job runs with publishing disabled.
    """

    @property
    def files(self) -> FileCollector:
        """The collector that writes this job's JSON Lines output."""
        return FileCollector(self.spark, self.output)

    def sinks(self, stream: DataFrame) -> Sinks:
        return (
            super().sinks(stream) | self.files.sinks(stream) | self.entry_sinks(stream)
        )


class ShardedCollector(StreamJob):
    """Writes each record as a JSON line under `lines`, partitioned by its request path's shard.

    Partitions are named `route=shard-<id>`, or `route=unassigned` for paths with no shard.
    """

    def __init__(self, spark: SparkSession, output: str, shards: DataFrame):
        super().__init__(spark, output)
        self.shards = shards

    def sinks(self, stream: DataFrame) -> Sinks:
        routed_df = with_shard(stream, self.shards).withColumn("route", _route_column())
        return {"lines": record_sink(routed_df, f"{self.output}/lines", "route")}

    def result(self) -> DataFrame:
        """Return the line count and time range for each shard and for unassigned records."""
        route_stats = (
            read_written_records(self.spark, f"{self.output}/lines", "route")
            .groupBy("route")
            .agg(
                count("*").alias("line_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        shards = self.shards.select(
            "shard_id", "worker_id", _route_column().alias("route")
        )
        return (
            shards.join(route_stats, "route", "full")
            .drop("route")
            .fillna({"line_count": 0})
        )


def _route_column() -> Column:
    return coalesce(concat(lit("shard-"), url_encode("shard_id")), lit("unassigned"))
