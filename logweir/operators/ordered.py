"""Running aggregates over a total order, without sending a whole group to one task.

A plain window sends every row of a partition key, or of the whole table, to one task. These
operators range-partition the rows into consecutive slices of roughly equal size, regardless of key
skew. The window runs within each slice, and the carry-over from earlier slices is joined in from
a table of partial aggregates with at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from logweir.functions.columns import ColumnOrName
from logweir.functions.numbers import floor_div
from logweir.operators.joins import null_safe_join
from logweir.sources.workspace import checkpoint

SLICE = "slice"
OPENS_SLICE = "opens_slice"

_BLOCK_POSITIONS = 50_000

# Smaller slices fit in a single Spark memory page, so splitting them would only add tasks.
_LEAST_SPLIT_ROWS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate and a `combine` function that merges a slice's carry-over and local result.

    With `whole_group`, the carry-over already covers all slices, including the current one.
    With `inclusive`, it covers the preceding slices and the current one.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False
    inclusive: bool = False

    def over(self, window: WindowSpec, value: ColumnOrName) -> Column:
        """Aggregate `value` over the preceding rows, those plus the current row, or all rows."""
        running_end = Window.currentRow if self.inclusive else -1
        frame_end = Window.unboundedFollowing if self.whole_group else running_end
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum over the group's preceding rows; 0 for its first row."""
    return RunningAggregate(value, F.sum, _add)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the group's preceding rows; null for its first row."""
    return RunningAggregate(value, F.max, greatest)


def max_at_slice_start(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the group's preceding slices; null in its first slice."""
    return RunningAggregate(value, F.max, _keep_carried_value)


def max_at_slice_end(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum through the end of the current slice; null for single-slice groups."""
    return RunningAggregate(value, F.max, _keep_carried_value, inclusive=True)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum over all rows of the group, treating nulls as 0."""
    return RunningAggregate(coalesce(value, lit(0)), F.sum, coalesce, whole_group=True)


def group_min(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over all rows of the group."""
    return RunningAggregate(value, F.min, coalesce, whole_group=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    split: int = 1,
    keep_slice: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`, or over the whole table if `keys` is empty.

    Ties in `order_by` are broken arbitrarily. With `keep_slice`, the result retains the `slice`
    column, and a grouping that includes it needs no further shuffle. To leave headroom for such
    work, `split` divides each slice across up to that many tasks.
    """
    sliced_df = assign_slices(df, [*keys, *order_by])
    if split > 1:
        sliced_df = _split_slices(sliced_df, split)
    tasks = split * get_shuffle_partitions(df)
    result = with_sliced_running_aggregates(
        sliced_df, keys, order_by, tasks=tasks, **columns
    ).drop(OPENS_SLICE)
    return result if keep_slice else result.drop(SLICE)


def assign_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by `order_by` into roughly equal slices, numbered in the `slice` column.

    `opens_slice` flags the first row of each slice. Range boundaries are sampled, so the result is
    checkpointed to keep the slices stable across later uses, even after executor loss.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    # The lower 33 bits of the ID hold the row index within the partition.
    is_first = monotonically_increasing_id() % 2**33 == 0
    slice_cols = {SLICE: spark_partition_id(), OPENS_SLICE: is_first}
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(slice_cols)
    )


def with_sliced_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    tasks: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to rows that `assign_slices` has sliced by `keys` and `order_by`."""
    across_slices = Window.partitionBy(*keys).orderBy(SLICE)
    within_slice = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    # Only a group that starts a slice can span several, so one row per slice is broadcast.
    boundary_keys = broadcast(sliced_df.filter(OPENS_SLICE).select(*keys))
    boundary_groups = (
        null_safe_join(sliced_df, boundary_keys, keys, "semi") if keys else sliced_df
    )
    partial_aggs = boundary_groups.groupBy(SLICE, *keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    # `coalesce(1)` would run all upstream work in one task for input already partitioned by slice.
    carried = (
        partial_aggs.repartition(1)
        .select(
            SLICE,
            *keys,
            coalesce(
                lag(SLICE).over(across_slices), lead(SLICE).over(across_slices)
            ).alias("_neighbour"),
            *[
                spec.over(across_slices, name).alias(f"_carried_{name}")
                for name, spec in columns.items()
            ],
        )
        .filter(isnotnull("_neighbour"))
    )
    local_aggs = deal_slices(sliced_df, tasks).select(
        "*",
        *[
            spec.over(within_slice, spec.value).alias(name)
            for name, spec in columns.items()
        ],
    )
    return null_safe_join(
        local_aggs, broadcast(carried), [SLICE, *keys], "left"
    ).select(
        *sliced_df.columns,
        *[
            spec.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, spec in columns.items()
        ],
    )


def deal_slices(sliced_df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Assign slices to partitions round-robin, avoiding skew from hash collisions."""
    return sliced_df.repartitionById(tasks or get_shuffle_partitions(sliced_df), SLICE)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_trailing_sums(
    df: DataFrame, position: str, **sums: tuple[str, int]
) -> DataFrame:
    """Add a sum per `(column, width)` over the current and `width - 1` preceding positions.

    Positions must be distinct integers, so division alone buckets them into blocks of bounded size.
    Rows near the end of a block are replicated into the next. The summed columns must be integers.
    """
    max_lookback = max(width for _, width in sums.values()) - 1
    block_size = max(_BLOCK_POSITIONS, max_lookback)
    source_block = floor_div(col(position), block_size)
    last_block = floor_div(col(position) + max_lookback, block_size)
    block_window = Window.partitionBy("_block").orderBy(position)

    # Two cumulative sums cost O(1) per row, whereas a sliding frame is recomputed for every row.
    def cumulative_sum(column: str, offset: int) -> Column:
        total = F.sum(column).over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    columns = {
        name: cumulative_sum(column, 0) - cumulative_sum(column, -width)
        for name, (column, width) in sums.items()
    }
    replicated_df = df.withColumn("_block", explode(sequence(source_block, last_block)))
    return (
        replicated_df.withColumns(columns)
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def _split_slices(sliced_df: DataFrame, max_parts: int) -> DataFrame:
    """Split each slice checkpointed by `assign_slices` into up to `max_parts` consecutive ones."""
    part_size = greatest(ceil(count("*") / max_parts), lit(_LEAST_SPLIT_ROWS))
    part_sizes = broadcast(sliced_df.groupBy(SLICE).agg(part_size.alias("_size")))
    slice_cols = {
        SLICE: expr(f"int({SLICE} * {max_parts} + _place div _size)"),
        OPENS_SLICE: expr("_place % _size = 0"),
    }
    indexed_df = sliced_df.withColumn("_place", monotonically_increasing_id() % 2**33)
    return (
        indexed_df.join(part_sizes, SLICE)
        .withColumns(slice_cols)
        .select(sliced_df.columns)
    )


def _add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _keep_carried_value(carried: Column, _own: Column) -> Column:
    return carried
