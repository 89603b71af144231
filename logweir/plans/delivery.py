"""Audit topic delivery for missing and duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from logweir.functions.times import HOUR, MICROS_PER_SECOND, floor_time
from logweir.operators.ordered import max_before, with_running_aggregates
from logweir.schemas import MESSAGE_POSITION_SCHEMA, RECORD_SCHEMA


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Count redelivered messages and offset gaps per topic partition."""
    partition_keys = ["topic", "partition_no"]
    offsets = messages.groupBy(*MESSAGE_POSITION_SCHEMA).agg(
        count("*").alias("deliveries")
    )
    return (
        with_running_aggregates(
            offsets, partition_keys, ["msg_offset"], previous=max_before("msg_offset")
        )
        .withColumn("gap", expr("nvl(msg_offset - previous - 1, 0)"))
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("message_count"),
            F.sum(col("deliveries") - 1).alias("redelivered_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("gap") > 0).alias("gap_count"),
            F.sum("gap").alias("missing_offsets"),
            F.max("gap").alias("largest_gap"),
        )
    )


def retries_by_hour(messages: DataFrame) -> DataFrame:
    """Count values resent under a new offset, per topic and hour of the first send.

    Consumers can detect a redelivery by its offset, but they double-count these producer retries.
    """
    copies = col("copies")
    delay = (unix_micros("last_sent") - unix_micros("first_sent")) / MICROS_PER_SECOND
    return (
        messages.filter(isnotnull("msg_value"))
        .groupBy("topic", "msg_value")
        .agg(
            count_distinct("partition_no", "msg_offset").alias("copies"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .groupBy("topic", floor_time("first_sent", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("distinct_values"),
            count_if(copies > 1).alias("retried_values"),
            F.sum(copies - 1).alias("surplus_messages"),
            F.max(delay).alias("longest_delay_seconds"),
        )
    )


def reconcile_records(file_records: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Return the distinct records of both sources; `missing_from` is `files`, `topic` or null."""
    combined = file_records.select(
        *RECORD_SCHEMA, lit(True).alias("in_files")
    ).unionByName(topic_records.select(*RECORD_SCHEMA, lit(False).alias("in_files")))
    missing_from = when(bool_and("in_files"), "topic").when(
        ~bool_or("in_files"), "files"
    )
    return combined.groupBy(*RECORD_SCHEMA).agg(missing_from.alias("missing_from"))


def reconciliation_by_hour(reconciled: DataFrame) -> DataFrame:
    """Count each hour's records found in both sources or only one, from `reconcile_records`."""
    return reconciled.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        count_if(isnull("missing_from")).alias("in_both"),
        count_if(col("missing_from") == "topic").alias("file_only"),
        count_if(col("missing_from") == "files").alias("topic_only"),
    )
