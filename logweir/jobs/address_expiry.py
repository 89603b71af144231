"""Raw log archive that masks client IP addresses after a retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from logweir.functions.addresses import mask_address
from logweir.functions.times import HOUR, MICROS_PER_SECOND, utc_date
from logweir.schemas import TABLE_SCHEMAS
from logweir.sources import folders
from logweir.sources.tables import (
    append_parquet,
    read_parquet,
    replace_partitions,
    materialize_parquet,
)

RETENTION_HOURS = 48

_PARTITION_COLUMN = "received_date"
_COLUMNS = {
    **TABLE_SCHEMAS["access_log"],
    "expired": "boolean",
    _PARTITION_COLUMN: "date",
}


class ExpiringArchive:
    """Access log stored as Parquet, partitioned by arrival date, with an `expired` flag per row."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/rows"
        self._staging = f"{output}/staging"

    def add(self, log_df: DataFrame) -> None:
        """Append rows to the archive without masking their IP addresses."""
        self._restore_torn_days()
        df = log_df.withColumns(
            {"expired": lit(False), _PARTITION_COLUMN: utc_date("received_at")}
        )
        append_parquet(df.select(*_COLUMNS), self.path, _PARTITION_COLUMN)

    def read(self) -> DataFrame:
        """Read the archived rows."""
        return read_parquet(self.spark, self.path, _COLUMNS)

    def expire_addresses(self, keep_hours: int = RETENTION_HOURS) -> None:
        """Mask IP addresses in rows received more than `keep_hours` before the latest row.

        Only affected partitions are rewritten. Parquet partition overwrites are not atomic, so the
        masked partitions are fully staged first. If a run is interrupted, the next run restores
        any partially written partitions from staging before continuing.
        """
        self._restore_torn_days()
        df = self.read()
        latest_micros = df.agg(unix_micros(F.max("received_at"))).first()[0]
        if latest_micros is None:
            return
        cutoff = timestamp_micros(
            lit(latest_micros - keep_hours * HOUR * MICROS_PER_SECOND)
        )
        should_mask = (col("received_at") < cutoff) & ~col("expired")
        masked_df = _filter_to_matching_days(df, df.filter(should_mask)).withColumns(
            {
                "remote_addr": when(should_mask, mask_address()).otherwise(
                    col("remote_addr")
                ),
                "expired": col("expired") | should_mask,
            }
        )
        staged_df = materialize_parquet(masked_df, self._staging, _PARTITION_COLUMN)
        folders.note_own(self._staging)
        replace_partitions(staged_df, self.path, _PARTITION_COLUMN)
        folders.remove_if_owned(self.spark, self._staging)

    def _restore_torn_days(self) -> None:
        """Restore partially written partitions from staging.

        Masking preserves row counts, so a partition with fewer rows than in staging is incomplete.
        """
        if not folders.contains(
            self.spark, self._staging, f"{_PARTITION_COLUMN}=*/*.parquet"
        ):
            return
        staged_df = read_parquet(self.spark, self._staging, _COLUMNS)
        incomplete_df = staged_df.select(_PARTITION_COLUMN).exceptAll(
            self.read().select(_PARTITION_COLUMN)
        )
        replace_partitions(
            _filter_to_matching_days(staged_df, incomplete_df),
            self.path,
            _PARTITION_COLUMN,
        )


def _filter_to_matching_days(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter `df` to the dates in `dates_df`, using literal values to enable partition pruning."""
    dates = [
        row[_PARTITION_COLUMN]
        for row in dates_df.select(_PARTITION_COLUMN).distinct().collect()
    ]
    return df.filter(col(_PARTITION_COLUMN).isin(dates))
