"""Streaming jobs that deduplicate and store records."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import MINUTE
from logweir.plans.cleaning import filter_usable_rows
from logweir.schemas import REQUIRED_FIELDS, RECORD_SCHEMA
from logweir.sources.batch_tables import AppendTable
from logweir.sources.messages import ENTRY_TOPIC, topic_records
from logweir.sources.periods import PERIOD_COLUMN, period_of
from logweir.streaming.ledger import exclude_stored_rows
from logweir.streaming.runtime import Sinks, StreamJob, foreach_batch_sink


class RecordCleaner(StreamJob):
    """Deduplicates a stream, appending the first occurrence of each usable record to `records`.

    Duplicates can arrive arbitrarily late, but always have the same `ts`. Each batch is therefore
    compared only with stored records from the same minutes, and the table is the only state needed.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.records = AppendTable(
            spark, f"{output}/records", {**RECORD_SCHEMA, PERIOD_COLUMN: "bigint"}
        )

    def result(self) -> DataFrame:
        """Return the deduplicated records stored so far."""
        return self.records.read().drop(PERIOD_COLUMN)

    def sinks(self, stream: DataFrame) -> Sinks:
        usable_df = filter_usable_rows(stream, REQUIRED_FIELDS).select(*RECORD_SCHEMA)
        return {"records": foreach_batch_sink(usable_df, self._store)}

    def new_ones(self, distinct_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct records that are not yet stored, ready to be written."""
        with_period_df = distinct_df.select("*", period_of("ts", MINUTE))
        return exclude_stored_rows(self.records, with_period_df, MINUTE, batch_id)

    def _store(self, records: DataFrame, batch_id: int) -> None:
        self.records.write(self.new_ones(records.distinct(), batch_id), batch_id)


class TopicCleaner(RecordCleaner):
    """Writes cleaned, deduplicated records from the entry topic to `records`.

    Duplicates are detected by content, which catches both redeliveries and producer retries
    with a new offset.
    """

    def __init__(self, spark: SparkSession, output: str, topic: str = ENTRY_TOPIC):
        super().__init__(spark, output)
        self.topic = topic

    def sinks(self, stream: DataFrame) -> Sinks:
        return super().sinks(topic_records(stream, self.topic))
