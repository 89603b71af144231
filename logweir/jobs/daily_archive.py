"""Date-partitioned archive of cleaned records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date

from logweir.functions.times import DAY, slot_start, utc_date
from logweir.plans.cleaning import clean_records
from logweir.schemas import RECORD_SCHEMA
from logweir.sources.tables import read_parquet, replace_partitions, save_parquet


class DailyArchive:
    """Cleaned records stored as Parquet, partitioned by `log_date`, the UTC date of the request."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/records"

    def write(self, log_df: DataFrame) -> None:
        """Overwrite the entire archive with the cleaned log."""
        save_parquet(_clean_with_log_date(log_df), self.path, "log_date")

    def rebuild_day(self, log_df: DataFrame, day: date) -> None:
        """Overwrite a single date partition, reading only that day's records from the log.

        If the log no longer has records for that day, the existing partition is left unchanged.
        """
        epoch_day = unix_date(lit(day)).cast("bigint")
        ts = col("ts")
        day_df = log_df.filter(
            (ts >= slot_start(epoch_day, DAY)) & (ts < slot_start(epoch_day + 1, DAY))
        )
        replace_partitions(_clean_with_log_date(day_df), self.path, "log_date")

    def read(self) -> DataFrame:
        """Read the archived records; filtering on `log_date` prunes partitions."""
        return read_parquet(
            self.spark, self.path, {**RECORD_SCHEMA, "log_date": "date"}
        )

    def latest_day(self) -> date | None:
        """Return the latest date with records, or None if the archive is empty."""
        return self.read().agg(F.max("log_date")).first()[0]

    def contents(self) -> DataFrame:
        """Return the row count, unique IP count, total response time and time range per date."""
        return (
            self.read()
            .groupBy("log_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("remote_addr").alias("unique_ips"),
                F.sum("response_time").alias("total_response_time"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


def _clean_with_log_date(log_df: DataFrame) -> DataFrame:
    return clean_records(log_df).withColumn("log_date", utc_date("ts"))
