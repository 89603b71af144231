"""Sequence packing with hierarchical residual best-fit.

Each partition packs its pieces locally with best-fit decreasing. Nearly full bins are final.
Underfilled (residual) bins move to the next tree level as single items and are merged by further
rounds of best-fit. Those rounds shuffle only bin sizes, and the final joins shuffle only the
pieces in residual bins.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from logweir.llm.frames import columns_except, with_struct_fields
from logweir.sources.workspace import checkpoint

# `bin` is the bin's first item ID, `fill` its total size, and `residual` marks it for repacking.
_PLACEMENT_SCHEMA = "item long, bin long, offset long, fill long, residual boolean"


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.995,
    group_items: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Pack rows contiguously into sequences by `length`, adding `sequence_id` and `offset`.

    Each best-fit pass handles up to roughly `group_items` items and promotes at most
    `group_items // fan_in` bins to the next level: the emptiest ones below `fill_threshold`.
    This cap shrinks each level even if no bin can be filled. The remaining bins become sequences
    unchanged, and every row is assigned exactly once.

    Rows of equal length are placed in input order. A null length counts as 0, and a length above
    `capacity` raises an error. Sequence assignments depend on the input partitioning.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError(
            "The fan-in must lie between 2 and the number of items in a group."
        )

    def pack_items(items: pa.Table) -> pa.Table:
        ids = items["item"].to_numpy()
        sizes = items["size"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        underfilled = np.unique(bins[bin_sizes[bins] < fill_threshold * capacity])
        residual_bins = underfilled[
            np.argsort(bin_sizes[underfilled], kind="stable")[: group_items // fan_in]
        ]
        columns = [
            ids,
            ids[bins],
            offsets,
            bin_sizes[bins],
            np.isin(bins, residual_bins),
        ]
        return pa.table(columns, ["item", "bin", "offset", "fill", "residual"])

    @arrow_udf(_PLACEMENT_SCHEMA)
    def pack_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _rebatch(batches, group_items):
            yield pack_items(
                pa.Table.from_struct_array(group)
            ).to_struct_array().combine_chunks()

    def pack_group(items: pa.Table) -> pa.Table:
        return pack_items(items.sort_by("item"))

    items = pieces.select(
        struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row"),
        monotonically_increasing_id().alias("item"),
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
    )
    levels = [
        checkpoint(
            with_struct_fields(items, pack_partition(struct("item", "size")), ["item"])
        )
    ]
    num_groups = None
    while num_groups != 1:
        bins = (
            levels[-1]
            .filter("residual AND item = bin")
            .selectExpr("item", "fill AS size")
        )
        num_groups = max(-(-bins.count() // group_items), 1)
        grouped = bins.withColumn("group", pmod(xxhash64("item"), num_groups)).groupBy(
            "group"
        )
        levels.append(checkpoint(grouped.applyInArrow(pack_group, _PLACEMENT_SCHEMA)))

    placements = levels.pop()
    for level in reversed(levels):
        parent_bins = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS base"
        )
        remapped = level.filter("residual").join(parent_bins, "bin")
        remapped = remapped.withColumns(
            {"bin": col("outer_bin"), "offset": expr("base + offset")}
        )
        placements = level.filter("NOT residual").unionByName(
            remapped.select(level.columns)
        )
    return placements.selectExpr("row.*", "bin AS sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and offset within the bin."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"A length lies outside 0 to {capacity}.")
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_idx = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _rebatch(batches: Iterator[pa.Array], batch_size: int) -> Iterator[pa.Array]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_arrays([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and len(buffer):
        yield buffer
