"""Queries that encode, decode, audit and consume Kafka messages."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.file_checks import reconcile
from logweir.plans.delivery import delivery_audit, retries_by_hour
from logweir.sources.kafka import Kafka
from logweir.sources.messages import encode_entries, encode_stats
from logweir.sources.replay import replayed
from logweir.sources.tables import read_table, stream_table
from logweir.sources.workspace import new_folder
from logweir.streaming import consumers
from logweir.streaming.cleaning import TopicCleaner
from logweir.streaming.monitor import LiveTail, Monitor, stream_from_latest


def entry_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Encode records as keyed JSON messages and send them if the environment sets a broker."""
    messages_df = encode_entries(read_table(spark, tables, "access_log"), "entry_id")
    Kafka.from_environment().send(messages_df)
    return messages_df.drop("sent_at")


def window_stats_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Encode reports as keyed JSON messages and send them if the environment sets a broker."""
    messages_df = encode_stats(
        read_table(spark, tables, "window_reports").distinct(), "report_id"
    )
    Kafka.from_environment().send(messages_df)
    return messages_df.drop("sent_at")


def topic_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report lost and redelivered messages per topic partition."""
    return delivery_audit(read_table(spark, tables, "topic_messages"))


def topic_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Report retries (same value, new offset) per topic and hour; these inflate counts."""
    return retries_by_hour(read_table(spark, tables, "topic_messages"))


def file_topic_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records per hour that reached the files, the topic, or both."""
    lines_df = read_table(spark, tables, "log_lines")
    messages_df = read_table(spark, tables, "topic_messages")
    return reconcile(lines_df, messages_df, new_folder(spark, "reconciliation"))


def topic_entry_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the entry topic into typed records, using consumer defaults for missing fields."""
    job = consumers.EntryDecoder(spark, new_folder(spark, "entries"))
    return (
        job.drain(stream_table(spark, tables, "topic_messages")).result().drop("topic")
    )


def topic_demux(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each message as an entry, statistics or invalid, and flag misrouted messages."""
    job = consumers.Demultiplexer(spark, new_folder(spark, "demux"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def window_stats_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export statistics messages from all topics to a typed columnar table."""
    job = consumers.StatsExporter(spark, new_folder(spark, "export"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def stream_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return cumulative request counts per status code from the entry topic."""
    job = consumers.StatusCounter(spark, new_folder(spark, "statuses"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def stream_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Count validation failures per minute on the entry topic."""
    job = consumers.EntryValidator(spark, new_folder(spark, "validator"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def stream_clean_log(spark: SparkSession, tables: str) -> DataFrame:
    """Build the cleaned log from the entry topic, deduplicating retries and redeliveries."""
    job = TopicCleaner(spark, new_folder(spark, "cleaner"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def stream_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Compute entry topic snapshots over five-minute windows that slide every ten seconds."""
    job = Monitor(spark, new_folder(spark, "monitor"))
    return job.drain(stream_table(spark, tables, "topic_messages")).result()


def live_topic_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Skip the topic's backlog and report the trailing five minutes after each of six batches."""
    job = LiveTail(spark, new_folder(spark, "tail"), clock=None)
    with replayed(
        read_table(spark, tables, "topic_messages"), "sent_at", parts=7
    ) as replay:
        next(replay.deliveries)
        with job.start(stream_from_latest(spark, replay.folder), "100 milliseconds"):
            for _ in replay.deliveries:
                job.catch_up()
    return job.result()
