"""Exact statistics of overlapping windows, without copying every row into every window.

Windows are numbered *slots*. A *span* is a row representing `n` records with a given value that
belong to every slot from `first_slot` to `last_slot`. This covers both sliding time windows and
trailing frames. Instead of being exploded into slots, a long span is decomposed into a few aligned
*blocks* of 1, 2, 4, ... slots, and each slot sums the one block of each size that contains it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
)

from logweir.operators.ordered import SLICE, assign_slices
from logweir.operators.ranking import most_frequent
from logweir.sources.workspace import checkpoint

SPAN_COLUMNS = ("first_slot", "last_slot")

_BLOCK_KEYS = ["level", "block"]
_MAX_LEVEL = 31


def explode_slots(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `slot` it covers."""
    return spans.withColumn("slot", explode(sequence(*SPAN_COLUMNS))).drop(
        *SPAN_COLUMNS
    )


def add_slot_totals(spans: DataFrame, value_col: str, slots: DataFrame) -> DataFrame:
    """Add the record count `n` and `value_sum` to each non-empty `slot`."""
    sum_aggs = F.sum("n").alias("n"), F.sum("value_sum").alias("value_sum")
    span_totals = (
        spans.withColumn("value_sum", col(value_col) * col("n"))
        .groupBy(*SPAN_COLUMNS)
        .agg(*sum_aggs)
    )
    block_totals = _split_into_blocks(span_totals).groupBy(*_BLOCK_KEYS).agg(*sum_aggs)
    return (
        _explode_block_levels(slots)
        .join(block_totals, _BLOCK_KEYS)
        .groupBy(*slots.columns)
        .agg(*sum_aggs)
    )


def merge_span_counts(spans: DataFrame, *keys: str) -> DataFrame:
    """Sum each key's overlapping spans into disjoint spans with a constant count.

    The spans must be pre-aggregated so that each key has few rows per slot regardless of traffic.
    """
    deltas_expr = "stack(2, first_slot, n, last_slot + 1, -n) AS (slot, change)"
    deltas = spans.selectExpr(*keys, deltas_expr)
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    return deltas.select(
        *keys,
        col("slot").alias("first_slot"),
        (lead("slot").over(by_slot) - 1).alias("last_slot"),
        F.sum("change").over(by_slot).alias("n"),
    ).filter("n > 0 AND first_slot <= last_slot")


def top_key_per_slot(merged_spans: DataFrame, key: str) -> DataFrame:
    """Return the top key by `n` per `slot` from `merge_span_counts`; the smallest key wins ties."""
    top_key_aggs = [most_frequent(key, "n").alias(key), F.max("n").alias("n")]
    # Among spans with the same start, each can only rank first after all higher-ranked ones end.
    higher_ranked = (
        Window.partitionBy("first_slot")
        .orderBy(desc("n"), key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        merged_spans.groupBy(*SPAN_COLUMNS)
        .agg(*top_key_aggs)
        .withColumn(
            "first_slot",
            greatest("first_slot", F.max("last_slot").over(higher_ranked) + 1),
        )
        .filter("first_slot <= last_slot")
    )
    return explode_slots(candidates).groupBy("slot").agg(*top_key_aggs)


def values_at_ranks(
    spans: DataFrame, value_col: str, target_ranks: DataFrame
) -> DataFrame:
    """Return the values at zero-based ranks `low_rank` to `high_rank` for each target `slot`.

    Each row includes the value's count `n` and the number of the slot's records `below` it. Values
    are range-partitioned into balanced slices. Counts per slot and slice identify the slices that
    contain the target ranks, and only their spans are expanded and sorted.
    """
    sliced_df = assign_slices(spans.select(*SPAN_COLUMNS, value_col, "n"), [value_col])
    slice_counts = sliced_df.groupBy(*SPAN_COLUMNS, SLICE).agg(F.sum("n").alias("n"))
    preceding_slices = (
        Window.partitionBy("slot")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contains_target_rank = "below <= high_rank AND below + n > low_rank"
    target_slices = checkpoint(
        explode_slots(merge_span_counts(slice_counts, SLICE))
        .withColumn("below", coalesce(F.sum("n").over(preceding_slices), lit(0)))
        .join(target_ranks, "slot")
        .filter(contains_target_rank)
        .drop("n")
    )
    # At most one row per slice is broadcast.
    candidates = sliced_df.join(
        broadcast(target_slices.select(SLICE).distinct()), SLICE, "semi"
    )
    block_counts = (
        _split_into_blocks(candidates)
        .groupBy(*_BLOCK_KEYS, SLICE, value_col)
        .agg(F.sum("n").alias("n"))
    )
    preceding_values = (
        Window.partitionBy("slot", SLICE)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_counts.join(_explode_block_levels(target_slices), [*_BLOCK_KEYS, SLICE])
        .groupBy(*target_slices.columns, value_col)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "below", col("below") + coalesce(F.sum("n").over(preceding_values), lit(0))
        )
        .filter(contains_target_rank)
        .drop(SLICE, "low_rank", "high_rank")
    )


def _split_into_blocks(spans: DataFrame) -> DataFrame:
    """Cover each span exactly, with at most two blocks of `2 ** level` slots per level."""
    max_level = expr("length(bin(last_slot - first_slot + 1)) - 1")
    return (
        spans.withColumn("level", explode(sequence(lit(0), max_level)))
        .withColumn("_low", expr("shiftright(first_slot - 1, level) + 1"))
        .withColumn("_high", expr("shiftright(last_slot + 1, level) - 1"))
        .selectExpr(
            "*",
            "stack(2, _low, _low & 1 = 1, _high, _high & 1 = 0) AS (block, _unpaired)",
        )
        .filter("_low <= _high AND _unpaired")
        .drop(*SPAN_COLUMNS, "_low", "_high", "_unpaired")
    )


def _explode_block_levels(slots: DataFrame) -> DataFrame:
    """Explode each `slot` into one row per level, with the block that contains it."""
    levels = slots.selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL})) AS level")
    return levels.withColumn("block", expr("shiftright(slot, level)"))
