"""Ingestion of real logs from JSON Lines files and the entry topic."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftright,
    timestamp_seconds,
)

from logweir.functions.times import utc_date
from logweir.plans.quality import split_valid
from logweir.schemas import ARRIVAL_ORDER, RECORD_SCHEMA, TABLE_SCHEMAS
from logweir.sources import folders
from logweir.sources.batch_tables import AppendTable, HandoffTable, SnapshotTable
from logweir.sources.file_progress import FileProgressTracker
from logweir.sources.jsonl import list_parts
from logweir.sources.kafka import Kafka
from logweir.sources.messages import (
    KIND_ENTRY,
    ENTRY_TOPIC,
    KIND_JUNK,
    encode_entries,
    filter_by_kind,
)
from logweir.sources.tables import stream_parquet
from logweir.sources.workspace import checkpoint
from logweir.streaming.cleaning import RecordCleaner
from logweir.streaming.consumers import NOT_AN_OBJECT_ERROR, Consumer
from logweir.streaming.dashboard import CountingDashboard
from logweir.streaming.runtime import Sinks, foreach_batch_sink, periodic_sinks

_ORIGIN_SCHEMA = {"source_offset": "bigint", "collector": "string"}
_ROW_SCHEMA = {"source_offset": "bigint", **TABLE_SCHEMAS["access_log"]}
_SOURCES = ("file", "topic")


class _SourceTables:
    """One source's partitions of the ingestion tables, with their own sequence of batch IDs."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.name = name
        self.rows = HandoffTable(
            spark,
            f"{output}/access_log/source={name}",
            {**_ROW_SCHEMA, "log_date": "date"},
            "log_date",
        )
        undecodable_schema = {
            **_ORIGIN_SCHEMA,
            "raw_text": "string",
            "errors": "array<string>",
        }
        self.undecodable = AppendTable(
            spark, f"{output}/undecodable/source={name}", undecodable_schema
        )
        self._used = SnapshotTable(
            spark, f"{output}/used_ids/{name}", {"count": "bigint"}
        )

    def write(
        self, records_df: DataFrame, undecodable_df: DataFrame, batch_id: int
    ) -> None:
        """Assign IDs and write the batch. Records are written last, as that write commits it."""
        self.undecodable.write(
            undecodable_df.withColumn("errors", lit([NOT_AN_OBJECT_ERROR])), batch_id
        )
        # monotonically_increasing_id() stores the partition ID above the lowest 33 bits.
        numbered_df = checkpoint(
            records_df.withColumn("serial", monotonically_increasing_id())
        )
        partition_id = shiftright("serial", 33)
        row_index = col("serial") % 2**33
        num_partitions, max_rows = (
            numbered_df.agg(F.max(partition_id) + 1, F.max(row_index) + 1)
            .fillna(0)
            .first()
        )
        id_offset = (self._used.read(before=batch_id).first() or [0])[0]
        next_id_offset = (
            lit(id_offset + num_partitions * max_rows).cast("bigint").alias("count")
        )
        self._used.write(
            self._used.spark.range(1, numPartitions=1).select(next_id_offset), batch_id
        )

        entry_id = (id_offset + row_index * num_partitions + partition_id) * len(
            _SOURCES
        ) + _SOURCES.index(self.name)
        output_df = numbered_df.withColumns(
            {"entry_id": entry_id, "log_date": utc_date("received_at")}
        )
        self.rows.write(output_df, batch_id)


class Intake(Consumer):
    """Ingests log files, the entry topic or both into the `access_log` table for downstream jobs.

    Every record becomes one unvalidated row with a unique, stable `entry_id`. For file rows,
    `collector` is the path relative to `log_files`, `source_offset` is the line number, and
    `received_at` is the file's maximum timestamp so far. For messages, these are the topic and
    partition, the offset and the send time. Files may grow and are polled once per interval.
    Input that is not a JSON object is stored with its raw text in `undecodable`.

    To ingest only files, pass None as the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        log_files: str | None = None,
        topic: str = ENTRY_TOPIC,
    ):
        super().__init__(spark, output, topic)
        self.log_files = log_files
        self._progress = FileProgressTracker(spark, f"{output}/read_files")
        self._files, self._messages = (
            _SourceTables(spark, output, name) for name in _SOURCES
        )

    def result(self) -> DataFrame:
        """Return the `access_log` table."""
        return self.access_log()

    def access_log(self) -> DataFrame:
        """Return the ingested rows, each with its `source`."""
        return self._by_source(self._files.rows, self._messages.rows).drop("log_date")

    def undecodable(self) -> DataFrame:
        """Return the lines and messages that are not JSON objects."""
        return self._by_source(self._files.undecodable, self._messages.undecodable)

    def sinks(self, stream_df: DataFrame | None) -> Sinks:
        if stream_df is None and self.log_files is None:
            raise ValueError("Name log files, a source of messages, or both.")
        sinks = {} if stream_df is None else super().sinks(stream_df)
        if self.log_files is not None:
            # Fail fast on a missing path, before any query starts.
            list_parts(self.spark, self.log_files)
            sinks |= periodic_sinks(self.spark, self._take_in_files)
        return sinks

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        with_collector_df = decoded_df.withColumn(
            "collector", concat_ws("/", "topic", "partition_no")
        )
        renames = {
            "msg_offset": "source_offset",
            "sent_at": "received_at",
            "msg_value": "raw_text",
        }
        rows_df = with_collector_df.withColumnsRenamed(renames)
        self._messages.write(
            filter_by_kind(rows_df, KIND_ENTRY),
            filter_by_kind(rows_df, KIND_JUNK),
            batch_id,
        )

    def _take_in_files(self) -> None:
        next_batch_id = self._files.rows.last_batch() + 1
        renames = {
            "file_name": "collector",
            "line_no": "source_offset",
            "raw_line": "raw_text",
        }
        received_at = coalesce("latest", timestamp_seconds(lit(0)))
        for batch_id, load in enumerate(
            self._progress.loads(self.log_files, next_batch_id), next_batch_id
        ):
            self._progress.write(load.progress, batch_id)
            rows_df = load.lines.withColumnsRenamed(renames).withColumn(
                "received_at", received_at
            )
            self._files.write(
                rows_df.filter("is_object"), rows_df.filter("NOT is_object"), batch_id
            )

    @staticmethod
    def _by_source(*tables: AppendTable) -> DataFrame:
        file_df, topic_df = (
            table.read().select(lit(name).alias("source"), "*")
            for name, table in zip(_SOURCES, tables, strict=True)
        )
        return file_df.union(topic_df)


class DashboardFeed(Intake):
    """Feeds the dashboard from log files, the entry topic or the deduplicated union of both.

    After ingestion, a second stage writes invalid rows to `quarantine` with their errors,
    deduplicates valid records across sources into `records`, and publishes them to `clean_topic`
    if a broker is configured. A third stage updates the `dashboard`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        log_files: str | None = None,
        topic: str = ENTRY_TOPIC,
        strict_octets: bool = False,
        clean_topic: str = "logs-clean",
        kafka: Kafka | None = None,
    ):
        super().__init__(spark, output, log_files, topic)
        self.strict_octets = strict_octets
        self.clean_topic = clean_topic
        self.kafka = kafka or Kafka.from_environment()
        quarantine_schema = {**_ROW_SCHEMA, "errors": "array<string>"}
        self.quarantine = AppendTable(spark, f"{output}/quarantine", quarantine_schema)
        self.cleaner = RecordCleaner(spark, output)
        self.dashboard = CountingDashboard(spark, output)
        clean_schema = {
            name: _ROW_SCHEMA[name] for name in [*ARRIVAL_ORDER, *RECORD_SCHEMA]
        }
        self._kept = HandoffTable(spark, f"{output}/kept", clean_schema)

    def result(self) -> DataFrame:
        """Return the dashboard's counters per status and per path."""
        return self.dashboard.counters()

    def figures(self) -> DataFrame:
        return self.dashboard.figures()

    def stages(self, stream_df: DataFrame | None) -> Iterator[Sinks]:
        yield self.sinks(stream_df)
        yield {
            "cleaning": foreach_batch_sink(
                self._follow("access_log", _ROW_SCHEMA), self._keep_valid
            )
        }
        yield self.dashboard.sinks(self._follow("kept", self._kept.columns))

    def _follow(self, table_name: str, schema: dict[str, str]) -> DataFrame:
        folders.create(self.spark, f"{self.output}/{table_name}")
        return stream_parquet(self.spark, f"{self.output}/{table_name}", schema)

    def _keep_valid(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid(batch_df, self.strict_octets)
        self.quarantine.write(rejected_df, batch_id)
        deduped_df = valid_df.groupBy(*RECORD_SCHEMA).agg(
            *[F.min(name).alias(name) for name in ARRIVAL_ORDER]
        )
        new_df = checkpoint(self.cleaner.new_ones(deduped_df, batch_id))
        self.cleaner.records.write(new_df, batch_id)
        self._kept.write(new_df, batch_id)
        self.kafka.send(encode_entries(new_df, topic=self.clean_topic))
