"""Cross-batch deduplication backed by permanent tables instead of streaming state.

Duplicates share a timestamp, so a batch is compared only with the data stored for its own time
periods. The cost stays constant as the history grows, and duplicates are detected no matter how
late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, shiftright

from logweir.functions.times import MINUTE
from logweir.operators.joins import broadcast_if_small, null_safe_join
from logweir.schemas import ColumnTypes
from logweir.sources.batch_tables import AppendTable, MergeTable
from logweir.sources.periods import PERIOD_COLUMN, Periods, period_of
from logweir.sources.workspace import checkpoint


class PositionLedger:
    """A persistent set of processed positions, each ending in a sequence number such as an offset.

    Each row stores a range of 64 sequence numbers as a bitmap, so gaps need no extra storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        position_schema: ColumnTypes,
        time_col: str,
    ):
        *group_cols, sequence_col = position_schema
        self._keys = [PERIOD_COLUMN, *group_cols, "range_no"]
        self._filing = {
            PERIOD_COLUMN: period_of(time_col, MINUTE),
            "range_no": shiftright(sequence_col, 6),
            "bit": expr(f"shiftleft(1L, int({sequence_col} & 63))"),
        }
        schema = {
            name: position_schema.get(name, "bigint") for name in [*self._keys, "bits"]
        }
        self._table = MergeTable(spark, path, schema, self._merge)

    def unseen(self, df: DataFrame, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate `df`, derived from `batch_df`, and drop positions recorded by earlier batches."""
        if batch_id == 0:
            return df.distinct()
        batch_periods = Periods.of(batch_df.select(self._filing[PERIOD_COLUMN]), MINUTE)
        seen_df = self._table.read(before=batch_id, where=batch_periods.nearby())
        joined_df = (
            df.distinct().withColumns(self._filing).join(seen_df, self._keys, "left")
        )
        return joined_df.filter("nvl(bits, 0) & bit = 0").select(df.columns)

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Mark the positions in `df` as processed in this batch."""
        bitmaps_df = df.withColumns(self._filing).withColumnRenamed("bit", "bits")
        self._table.write(self._merge(bitmaps_df), batch_id)

    def _merge(self, bitmaps_df: DataFrame) -> DataFrame:
        return bitmaps_df.groupBy(*self._keys).agg(bit_or("bits").alias("bits"))


def exclude_stored_rows(
    table: AppendTable, df: DataFrame, period_seconds: int, batch_id: int
) -> DataFrame:
    """Drop rows that earlier batches wrote to `table`, matching on all of the table's columns.

    The table uses periods of `period_seconds`. It is not shuffled if `df` is small enough to broadcast.
    """
    if batch_id == 0:
        return df
    df = checkpoint(df)
    join_keys = list(table.columns)
    stored_df = table.read(
        before=batch_id, where=Periods.of(df, period_seconds).nearby()
    )
    duplicates_df = null_safe_join(
        stored_df, broadcast_if_small(df.select(join_keys)), join_keys, "semi"
    )
    return null_safe_join(df, duplicates_df, join_keys, "anti")
