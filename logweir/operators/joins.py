"""Null-safe joins, size-based broadcast joins and skew joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    equal_null,
    octet_length,
    struct,
    to_json,
)

from logweir.sources.workspace import checkpoint

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 1_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality; supports inner, left, semi and anti."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Estimate the size of `df` and, if it fits, add a broadcast hint to avoid a shuffle."""
    return broadcast(df) if _estimate_size_in_bytes(df) <= max_bytes else df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Inner join to a lookup table with unique keys, whose `count_col` counts each key's rows.

    The `hot_keys` most frequent keys are broadcast, so their rows are not shuffled. Each remaining
    key holds less than `1 / hot_keys` of the rows, so their shuffle is balanced.
    """
    keys = list(keys)
    hot_df = broadcast(lookup_df.orderBy(desc(count_col), *keys).limit(hot_keys))
    return df.join(hot_df, keys).unionByName(
        df.join(hot_df, keys, "left_anti").join(lookup_df, keys)
    )


def left_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join on non-null keys to a materialized lookup table of any size with one row per key.

    The lookup is broadcast if it fits. Otherwise rows are counted per key for a skew join.
    """
    keys = list(keys)
    if _estimate_size_in_bytes(lookup_df) <= max_bytes:
        return df.join(broadcast(lookup_df), keys, "left")
    lookup_with_counts = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).join(lookup_df, keys, "left")
    )
    return skew_join(df, checkpoint(lookup_with_counts), keys, "_rows").drop("_rows")


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
