"""Compute the mode and the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when

from logweir.functions.columns import ColumnOrName, as_column


def most_frequent(
    value_col: str, count_col: ColumnOrName, tie: ColumnOrName | None = None
) -> Column:
    """Aggregate value counts to the non-null value with the highest count.

    Ties are broken by the smallest `tie`, which defaults to the value itself.
    """
    sort_key = struct(
        (-as_column(count_col)).alias("fewer"), value_col if tie is None else tie
    )
    return min_by(value_col, when(isnotnull(value_col), sort_key))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the per-group limit before the shuffle, so group size
    does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
