"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each key hashes into the arc ending at the next virtual node clockwise and is assigned to that
node's shard. If the shard is full, the key overflows clockwise to the first shard with capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", 2018). All keys in an
arc probe the same nodes, so overflow is resolved from per-arc row counts, and a row's shard follows
from its rank within the arc. Rows are processed with built-in Spark functions only.
"""

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lag,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from logweir.llm.frames import column, columns_except, with_group_rank
from logweir.sources.tables import save_parquet

# Keeps the ring and its per-arc counts small enough to collect and broadcast.
MAX_RING_NODES = 2**18

_POSITION_BITS = 62


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard.

    Each shard holds at most `1 + slack` times the mean row count, rounded up; with zero slack,
    shard sizes differ by at most one. Higher slack moves fewer rows when the shard count changes.
    Null is treated as a regular key. Rows with the same key share a shard unless it fills up, and
    their slot order is unspecified. Empty input produces an empty result.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_RING_NODES} nodes, and no negative slack."
        )
    spark = df.sparkSession
    ring_df = build_ring_nodes(spark, num_shards, virtual_nodes)
    hashed_df = df.select(
        ring_position(column(key_col)).alias("position"),
        struct(*columns_except(df, ["shard", "slot"])).alias("row"),
    )
    ranked_df = with_group_rank(
        _with_arc(hashed_df, ring_df, num_shards * virtual_nodes), ["arc"], ["position"]
    )

    arc_counts_df = ring_df.join(
        ranked_df.groupBy("arc").count(), "arc", "left"
    ).fillna(0, "count")
    _, arc_shards, arc_loads = zip(
        *sorted(arc_counts_df.select("arc", "shard", "count").collect())
    )
    assignments = list(
        _assign_arcs_to_shards(
            arc_shards,
            arc_loads,
            _compute_shard_capacities(sum(arc_loads), num_shards, slack),
        )
    )
    fields = ["arc", "first_rank", "end_rank", "shard", "first_slot"]
    assignments_df = (
        spark.range(1)
        .select(
            explode(
                from_json(lit(json.dumps(assignments)), "array<array<long>>")
            ).alias("run")
        )
        .select(*[col("run")[i].alias(name) for i, name in enumerate(fields)])
    )
    return (
        ranked_df.join(broadcast(assignments_df), "arc")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*", "int(shard) AS shard", "first_slot + rank - first_rank AS slot"
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, ordered by `slot` within and across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    save_parquet(sorted_df, path, "shard")


def ring_position(*cols: Column) -> Column:
    """Hash the columns to a position on the ring."""
    return shiftrightunsigned(xxhash64(*cols), 64 - _POSITION_BITS)


def build_ring_nodes(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's `shard`, position (`node`), and the index of the `arc` it ends.

    A shard's node positions are independent of the total shard count.
    """
    return (
        spark.range(num_shards * virtual_nodes, numPartitions=1)
        .selectExpr(
            f"id div {virtual_nodes} AS shard", f"id % {virtual_nodes} AS replica"
        )
        .select("shard", ring_position(col("shard"), col("replica")).alias("node"))
        .withColumn("arc", row_number().over(Window.orderBy("node", "shard")) - 1)
    )


def _with_arc(hashed_df: DataFrame, ring_df: DataFrame, num_nodes: int) -> DataFrame:
    """Look up each position's arc by equi-joining on equal-width bins of about two arcs each."""
    shift = _POSITION_BITS - num_nodes.bit_length()
    prev_node = lag("node", default=-1).over(Window.orderBy("arc"))
    arcs_df = ring_df.select(
        "arc", (prev_node + 1).alias("low"), col("node").alias("high")
    )
    wraparound_df = ring_df.selectExpr(
        "0 AS arc", "max(node) + 1 AS low", f"{2**_POSITION_BITS} AS high"
    )
    cells = explode(sequence(shiftright("low", shift), shiftright("high", shift)))
    return (
        hashed_df.withColumn("cell", shiftright("position", shift))
        .join(
            broadcast(arcs_df.unionByName(wraparound_df).withColumn("cell", cells)),
            "cell",
        )
        .filter("position BETWEEN low AND high")
        .select("arc", "position", "row")
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.floor(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _assign_arcs_to_shards(
    arc_shards: Sequence[int], arc_loads: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (arc, first rank, end rank, shard, first slot), moving overflow one node per pass."""
    shard_loads = [0] * len(capacities)
    assigned_by_arc = {arc: 0 for arc, load in enumerate(arc_loads) if load}
    for step in range(len(arc_shards)):
        for arc, assigned in list(assigned_by_arc.items()):
            shard = arc_shards[(arc + step) % len(arc_shards)]
            if num_rows := min(
                arc_loads[arc] - assigned, capacities[shard] - shard_loads[shard]
            ):
                yield arc, assigned, assigned + num_rows, shard, shard_loads[shard]
                shard_loads[shard] += num_rows
                assigned_by_arc[arc] += num_rows
        assigned_by_arc = {
            arc: assigned
            for arc, assigned in assigned_by_arc.items()
            if assigned < arc_loads[arc]
        }
