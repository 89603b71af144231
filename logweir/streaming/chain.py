"""End-to-end streaming pipeline: ingest, validate, publish, clean, archive and report."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, timestamp_seconds

from logweir.functions.paths import strict_path
from logweir.functions.times import DAY, utc_date
from logweir.operators.facets import split_facets
from logweir.plans.quality import split_valid
from logweir.plans.windows import WINDOW_SECONDS
from logweir.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from logweir.sources.batch_tables import MergeTable, merge_by_sum, keep_all
from logweir.sources.json_objects import decode_trusted_objects
from logweir.sources.kafka import Kafka
from logweir.sources.messages import (
    ENTRY_TOPIC,
    OUTGOING_SCHEMA,
    STATS_TOPIC,
    encode_entries,
)
from logweir.sources.periods import PERIOD_COLUMN, period_of
from logweir.sources.tables import read_parquet, stream_parquet
from logweir.streaming.cleaning import RecordCleaner
from logweir.streaming.collector import PublishingWindows
from logweir.streaming.ledger import exclude_stored_rows
from logweir.streaming.runtime import Sinks

_GROUP_KEY_SCHEMA = {"log_date": "date", "status": "int"}


class DailyStatusAggregator(RecordCleaner):
    """Archives deduplicated records and maintains metrics per day and status.

    Metrics are updated incrementally from newly stored records. A state table of the clients
    and paths seen for each day and status keeps the distinct counts exact.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        counts_schema = dict.fromkeys(
            ["request_count", "unique_ips", "unique_paths"], "bigint"
        )
        metrics_schema = {**_GROUP_KEY_SCHEMA, **counts_schema, "time_sum": "double"}
        self._figures = MergeTable(
            spark,
            f"{output}/daily_status",
            metrics_schema,
            merge_by_sum(list(_GROUP_KEY_SCHEMA)),
        )
        members_schema = {
            PERIOD_COLUMN: "bigint",
            "status": "int",
            "remote_addr": "string",
            "path": "string",
        }
        self._members = MergeTable(
            spark, f"{output}/daily_members", members_schema, keep_all
        )

    def result(self) -> DataFrame:
        """Return requests, mean response time and distinct clients and paths per day and status."""
        avg_expr = "time_sum / request_count AS avg_rt"
        metrics = self._figures.read()
        return metrics.selectExpr(
            *_GROUP_KEY_SCHEMA, "request_count", avg_expr, "unique_ips", "unique_paths"
        )

    def _store(self, records: DataFrame, batch_id: int) -> None:
        super()._store(records, batch_id)
        new_records = self.records.read_batch(batch_id).withColumns(
            {PERIOD_COLUMN: period_of("ts", DAY), "path": strict_path()}
        )
        members = split_facets(
            new_records, [PERIOD_COLUMN, "status"], ["remote_addr"], ["path"]
        ).distinct()
        self._members.write(
            exclude_stored_rows(self._members, members, DAY, batch_id), batch_id
        )
        increments = (
            new_records.select(PERIOD_COLUMN, "status", "response_time")
            .unionByName(self._members.read_batch(batch_id), allowMissingColumns=True)
            .groupBy(
                utc_date(timestamp_seconds(PERIOD_COLUMN)).alias("log_date"), "status"
            )
            .agg(
                count("response_time").alias("request_count"),
                F.sum("response_time").alias("time_sum"),
                count("remote_addr").alias("unique_ips"),
                count("path").alias("unique_paths"),
            )
        )
        self._figures.write(increments, batch_id)


class StreamingPipeline(PublishingWindows):
    """Runs all stages from the incoming records to the daily status table.

    The first stage maintains `windows`, writes invalid rows to `quarantine` and writes valid rows
    as JSON messages to the `messages` folder. If a broker is configured, it also publishes the
    messages and window statistics to Kafka. The second stage, `board`, streams from that folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = WINDOW_SECONDS,
        strict_octets: bool = False,
        topic: str = ENTRY_TOPIC,
        stats_topic: str = STATS_TOPIC,
        kafka: Kafka | None = None,
    ):
        super().__init__(spark, output, window_seconds, topic, stats_topic, kafka)
        self.strict_octets = strict_octets
        self.board = DailyStatusAggregator(spark, output)

    def result(self) -> DataFrame:
        """Return the daily status table."""
        return self.board.result()

    def figures(self) -> DataFrame:
        return self.result().orderBy(desc("log_date"), desc("request_count"))

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their errors."""
        schema = {**TABLE_SCHEMAS["access_log"], "errors": "array<string>"}
        return read_parquet(self.spark, f"{self.output}/quarantine", schema)

    def sinks(self, stream: DataFrame) -> Sinks:
        valid_df, rejected_df = split_valid(stream, self.strict_octets)
        file_sinks = {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.output}/{name}"
            )
            for name, df in {
                "messages": encode_entries(valid_df),
                "quarantine": rejected_df,
            }.items()
        }
        return file_sinks | super().sinks(stream) | self.entry_sinks(valid_df)

    def stages(self, stream: DataFrame) -> Iterator[Sinks]:
        yield self.sinks(stream)
        messages = stream_parquet(
            self.spark, f"{self.output}/messages", OUTGOING_SCHEMA
        )
        yield self.board.sinks(
            decode_trusted_objects(messages, "msg_value", RECORD_SCHEMA)
        )
