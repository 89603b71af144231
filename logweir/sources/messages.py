"""Encoding and decoding of the two message types: log entries and window statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from logweir.schemas import RECORD_SCHEMA, WINDOW_STATS_SCHEMA, ColumnTypes
from logweir.sources.json_objects import decode_objects, encode_object

ENTRY_TOPIC = "logs"
STATS_TOPIC = "aggregated"

KIND_ENTRY = "entry"
KIND_STATS = "stats"
KIND_JUNK = "junk"

OUTGOING_SCHEMA: ColumnTypes = {
    "topic": "string",
    "msg_key": "string",
    "msg_value": "string",
    "sent_at": "timestamp",
}


def encode_entries(
    records: DataFrame, *passthrough_cols: str, topic: str = ENTRY_TOPIC
) -> DataFrame:
    """Encode each record as a message keyed by client address, with the send timestamp."""
    return records.select(
        *passthrough_cols, *_envelope(topic, "remote_addr", RECORD_SCHEMA)
    )


def encode_stats(
    window_stats: DataFrame, *passthrough_cols: str, topic: str = STATS_TOPIC
) -> DataFrame:
    """Encode each window's statistics as a message keyed by top path, with the send timestamp."""
    return window_stats.select(
        *passthrough_cols, *_envelope(topic, "top_path", WINDOW_STATS_SCHEMA)
    )


def decode_messages(messages: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Add each message's `kind` and the columns in `schema`, decoded from its payload.

    Producers may write to the wrong topic, so messages are classified by payload alone: an object
    with a non-null `total_requests` is `stats`, any other object is `entry`, and the rest is `junk`.
    """
    decoded_df = decode_objects(
        messages, "msg_value", schema, probes=["total_requests"]
    )
    kind = when(col("has_total_requests"), KIND_STATS).when(
        col("is_object"), KIND_ENTRY
    )
    return decoded_df.withColumn("kind", kind.otherwise(KIND_JUNK)).drop(
        "is_object", "has_total_requests"
    )


def filter_stats_candidates(messages: DataFrame) -> DataFrame:
    """Filter out messages that cannot be statistics, without parsing them.

    Statistics messages contain the key `total_requests`, either verbatim or with Unicode escapes.
    """
    value = col("msg_value")
    return messages.filter(value.contains("total_requests") | value.contains("\\u"))


def filter_by_kind(decoded_df: DataFrame, kind: str) -> DataFrame:
    """Return the decoded messages of the given kind."""
    return decoded_df.filter(col("kind") == kind)


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Return the messages on the given topic."""
    return messages.filter(col("topic") == topic)


def topic_records(messages: DataFrame, topic: str = ENTRY_TOPIC) -> DataFrame:
    """Return the log entries on a topic, with their record fields decoded."""
    return filter_by_kind(
        decode_messages(filter_by_topic(messages, topic), RECORD_SCHEMA), KIND_ENTRY
    )


def with_consumer_defaults(entries: DataFrame) -> DataFrame:
    """Fill nulls with the consumer defaults: status 0, response time 0 and an empty request."""
    return entries.fillna({"status": 0, "response_time": 0.0, "request": ""})


def _envelope(topic: str, key_col: str, schema: ColumnTypes) -> list[Column]:
    return [
        lit(topic).alias("topic"),
        coalesce(key_col, lit("")).alias("msg_key"),
        encode_object(schema).alias("msg_value"),
        current_timestamp().alias("sent_at"),
    ]
