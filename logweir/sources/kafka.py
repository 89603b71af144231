"""Kafka source and sink. Requires the `spark-sql-kafka-0-10` package when enabled."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Environment variables for the bootstrap servers, in order of precedence.
BROKER_ENV_VARS = ("KAFKA_BOOTSTRAP", "KAFKA_BROKERS")


@dataclass(frozen=True)
class Kafka:
    """Client for a Kafka cluster. Sending is a no-op if `servers` is not set."""

    servers: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_environment(cls) -> Self:
        """Create a client from the broker environment variables, disabled if none is set."""
        return cls(next(filter(None, map(os.environ.get, BROKER_ENV_VARS)), None))

    @property
    def enabled(self) -> bool:
        """Whether bootstrap servers are configured."""
        return bool(self.servers)

    def send(self, messages: DataFrame) -> None:
        """Send encoded messages at least once; task or batch retries can produce duplicates."""
        if self.enabled:
            to_kafka_rows(messages).write.format("kafka").options(
                **self._connection()
            ).save()

    def subscribe(
        self, spark: SparkSession, *topics: str, start: str = "latest"
    ) -> DataFrame:
        """Stream topics with the `topic_messages` schema, from the latest offsets by default."""
        if not self.enabled:
            raise ValueError(
                f"No Kafka broker is configured; set {BROKER_ENV_VARS[0]}."
            )
        reader = spark.readStream.format("kafka").options(**self._connection())
        return from_kafka_rows(
            reader.load(subscribe=",".join(topics), startingOffsets=start)
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema. The producer sets the timestamp."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
