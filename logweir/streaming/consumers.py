"""Topic consumer jobs. Redelivered messages are deduplicated; late messages are never dropped."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from logweir.functions.times import MINUTE, floor_time
from logweir.functions.validation import is_valid_record, rule_checks
from logweir.plans.quality import split_valid
from logweir.schemas import (
    MESSAGE_POSITION_SCHEMA,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    WINDOW_STATS_SCHEMA,
    ColumnTypes,
)
from logweir.sources import messages
from logweir.sources.batch_tables import AppendTable, MergeTable, merge_by_sum
from logweir.sources.json_objects import decode_objects
from logweir.sources.messages import (
    KIND_ENTRY,
    ENTRY_TOPIC,
    KIND_JUNK,
    KIND_STATS,
    STATS_TOPIC,
    filter_by_kind,
)
from logweir.sources.workspace import cached
from logweir.streaming.ledger import PositionLedger
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink

RAW_MESSAGE_SCHEMA = TABLE_SCHEMAS["topic_messages"]
NOT_AN_OBJECT_ERROR = "Not a JSON object"

_RAW_FIELDS = ("msg_key", "msg_value")
_DECODED_ENTRY_SCHEMA = {
    **MESSAGE_POSITION_SCHEMA,
    "sent_at": "timestamp",
    **RECORD_SCHEMA,
}
_DECODED_STATS_SCHEMA = {**MESSAGE_POSITION_SCHEMA, **WINDOW_STATS_SCHEMA}


class Consumer(StreamJob):
    """Decodes messages from one topic or all topics and passes each to `consume` exactly once."""

    decoded_columns: ColumnTypes = RECORD_SCHEMA

    def __init__(self, spark: SparkSession, output: str, topic: str | None = None):
        super().__init__(spark, output)
        self.topic = topic
        self._ledger = PositionLedger(
            spark, f"{output}/delivered", MESSAGE_POSITION_SCHEMA, "sent_at"
        )

    @abstractmethod
    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Update the outputs with new messages, which have a `kind` and the `decoded_columns`."""

    def needs_raw_value(self) -> Column:
        """Return the condition for retaining the raw key and value (default: malformed messages)."""
        return col("kind") == KIND_JUNK

    def sinks(self, stream_df: DataFrame) -> Sinks:
        filtered_df = (
            messages.filter_by_topic(stream_df, self.topic) if self.topic else stream_df
        )
        return {"messages": foreach_batch_sink(filtered_df, self._deliver)}

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # Decode before deduplicating to avoid shuffling the raw payloads of valid messages.
        raw_cols = {
            name: when(self.needs_raw_value(), col(name)) for name in _RAW_FIELDS
        }
        decoded_df = messages.decode_messages(
            batch_df, self.decoded_columns
        ).withColumns(raw_cols)
        with cached(self._ledger.unseen(decoded_df, batch_df, batch_id)) as new_df:
            self.consume(new_df, batch_id)
            self._ledger.record(new_df, batch_id)


class EntryDecoder(Consumer):
    """Appends typed entries with consumer defaults to `entries`; quarantines malformed messages."""

    def __init__(self, spark: SparkSession, output: str, topic: str = ENTRY_TOPIC):
        super().__init__(spark, output, topic)
        self.entries = AppendTable(spark, f"{output}/entries", _DECODED_ENTRY_SCHEMA)
        self.quarantine = AppendTable(spark, f"{output}/quarantine", RAW_MESSAGE_SCHEMA)

    def result(self) -> DataFrame:
        """Return the decoded entries."""
        return self.entries.read()

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        self.entries.write(
            messages.with_consumer_defaults(filter_by_kind(decoded_df, KIND_ENTRY)),
            batch_id,
        )
        self.quarantine.write(filter_by_kind(decoded_df, KIND_JUNK), batch_id)


class StatsExporter(Consumer):
    """Appends statistics messages from any topic to the typed table `window_stats`."""

    decoded_columns = WINDOW_STATS_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.window_stats = AppendTable(
            spark, f"{output}/window_stats", _DECODED_STATS_SCHEMA
        )

    def result(self) -> DataFrame:
        """Return the exported statistics."""
        return self.window_stats.read()

    def sinks(self, stream_df: DataFrame) -> Sinks:
        return super().sinks(messages.filter_stats_candidates(stream_df))

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        self.window_stats.write(filter_by_kind(decoded_df, KIND_STATS), batch_id)


class Demultiplexer(Consumer):
    """Routes messages from all topics to `entries`, `window_stats` or `quarantine` by kind."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.entries = AppendTable(spark, f"{output}/entries", _DECODED_ENTRY_SCHEMA)
        self.window_stats = AppendTable(
            spark, f"{output}/window_stats", _DECODED_STATS_SCHEMA
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", RAW_MESSAGE_SCHEMA)

    def needs_raw_value(self) -> Column:
        return col("kind") != KIND_ENTRY

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        # Stats messages are rare, so reparsing them is cheaper than checking every entry for their keys.
        stats_df = decode_objects(
            filter_by_kind(decoded_df, KIND_STATS), "msg_value", WINDOW_STATS_SCHEMA
        )
        self.entries.write(filter_by_kind(decoded_df, KIND_ENTRY), batch_id)
        self.window_stats.write(stats_df, batch_id)
        self.quarantine.write(filter_by_kind(decoded_df, KIND_JUNK), batch_id)

    def result(self) -> DataFrame:
        """Return each stored message's `kind` and whether it arrived on the wrong topic."""

        def read_with_labels(
            table: AppendTable, kind: str, is_misrouted: Column
        ) -> DataFrame:
            labels = {"kind": lit(kind), "misrouted": is_misrouted}
            return table.read().select(*MESSAGE_POSITION_SCHEMA).withColumns(labels)

        return (
            read_with_labels(self.entries, KIND_ENTRY, col("topic") != ENTRY_TOPIC)
            .union(
                read_with_labels(
                    self.window_stats, KIND_STATS, col("topic") != STATS_TOPIC
                )
            )
            .union(read_with_labels(self.quarantine, KIND_JUNK, lit(False)))
        )


class StatusCounter(Consumer):
    """Maintains `counts`: the cumulative request count and first/last seen times per status."""

    decoded_columns = {"status": "int"}

    def __init__(self, spark: SparkSession, output: str, topic: str = ENTRY_TOPIC):
        super().__init__(spark, output, topic)
        schema = {
            "status": "int",
            "request_count": "bigint",
            "first_seen": "timestamp",
            "last_seen": "timestamp",
        }
        self.counts = MergeTable(spark, f"{output}/counts", schema, self._merge)

    def result(self) -> DataFrame:
        """Return the counters, one row per status."""
        return self.counts.read()

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        increments_df = filter_by_kind(decoded_df, KIND_ENTRY).selectExpr(
            "nvl(status, 0) AS status",
            "1L AS request_count",
            "sent_at AS first_seen",
            "sent_at AS last_seen",
        )
        self.counts.write(self._merge(increments_df), batch_id)

    @staticmethod
    def _merge(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("status").agg(
            F.sum("request_count").alias("request_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class EntryValidator(Consumer):
    """Appends valid entries to `valid` and counts failures per `sent_at` minute in `by_minute`.

    Invalid entries and malformed messages go to `quarantine` with their errors and raw value.
    """

    _FAILURES = ("ip_errors", "path_errors", "status_errors", "time_errors")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str = ENTRY_TOPIC,
        strict_octets: bool = False,
    ):
        super().__init__(spark, output, topic)
        self.strict_octets = strict_octets
        quarantine_schema = {**RAW_MESSAGE_SCHEMA, "errors": "array<string>"}
        counts_schema = dict.fromkeys(
            ["entry_count", "valid_count", *self._FAILURES], "bigint"
        )
        by_minute_schema = {"minute_start": "timestamp", **counts_schema}
        self.valid = AppendTable(spark, f"{output}/valid", _DECODED_ENTRY_SCHEMA)
        self.quarantine = AppendTable(spark, f"{output}/quarantine", quarantine_schema)
        self.by_minute = MergeTable(
            spark,
            f"{output}/by_minute",
            by_minute_schema,
            merge_by_sum(["minute_start"]),
        )

    def result(self) -> DataFrame:
        """Return the entry and validation failure counts per minute."""
        return self.by_minute.read()

    def needs_raw_value(self) -> Column:
        return ~is_valid_record(self.strict_octets)

    def consume(self, decoded_df: DataFrame, batch_id: int) -> None:
        entries_df = filter_by_kind(decoded_df, KIND_ENTRY)
        malformed_df = filter_by_kind(decoded_df, KIND_JUNK).withColumn(
            "errors", lit([NOT_AN_OBJECT_ERROR])
        )
        valid_df, rejected_df = split_valid(entries_df, self.strict_octets)
        self.valid.write(valid_df, batch_id)
        self.quarantine.write(rejected_df.unionByName(malformed_df), batch_id)

        checks = zip(
            self._FAILURES, rule_checks(self.strict_octets).values(), strict=True
        )
        counts_df = entries_df.groupBy(
            floor_time("sent_at", MINUTE).alias("minute_start")
        ).agg(
            count("*").alias("entry_count"),
            count_if(is_valid_record(self.strict_octets)).alias("valid_count"),
            *[count_if(~check).alias(name) for name, check in checks],
        )
        self.by_minute.write(counts_df, batch_id)
