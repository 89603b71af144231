"""Test consistent hashing: load balance, clockwise overflow and rebalancing on adding a shard."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from logweir.llm.hash_ring import (
    assign_shards,
    build_ring_nodes,
    ring_position,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import group_records, get_physical_plan, rows, values


def assert_contiguous_slots(assignments: list[dict]) -> None:
    for shard_rows in group_records(assignments, lambda row: row["shard"]).values():
        assert values(shard_rows, "slot") == list(range(len(shard_rows)))


@pytest.mark.parametrize(("slack", "capacity"), [(0.0, 200), (0.1, 220)])
def test_clockwise_assignment_skips_only_full_shards(spark, slack, capacity):
    keys_df = (
        spark.range(1_400).toDF("doc_id").withColumn("at", ring_position(col("doc_id")))
    )
    assignments = rows(assign_shards(keys_df, 7, virtual_nodes=3, slack=slack))
    node_positions, node_shards = zip(
        *values(build_ring_nodes(spark, 7, 3), "node", "shard")
    )
    shard_sizes = Counter(row["shard"] for row in assignments)

    overflow_count = 0
    for row in assignments:
        start_index = bisect_left(node_positions, row["at"])
        probe_order = node_shards[start_index:] + node_shards[:start_index]
        skipped_shards = probe_order[: probe_order.index(row["shard"])]
        assert all(shard_sizes[shard] == capacity for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count > 0
    assert (shard_sizes.total(), max(shard_sizes.values())) == (1_400, capacity)
    assert_contiguous_slots(assignments)


def test_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(30_000).toDF("doc_id")
    before, after = (
        values(assign_shards(keys_df, num_shards), "doc_id", "shard")
        for num_shards in (24, 25)
    )
    assert sum(old != new for old, new in zip(before, after)) < 2.5 * 30_000 / 25


def test_assignment_is_independent_of_input_partitioning(spark):
    keys_df = spark.range(500).toDF("doc_id")
    input_dfs = keys_df.coalesce(1), keys_df.orderBy(desc("doc_id")).repartition(5)
    coalesced, repartitioned = (
        values(assign_shards(df, 6), "doc_id", "shard", "slot") for df in input_dfs
    )
    assert coalesced == repartitioned


def test_balances_hot_and_null_keys_and_preserves_columns(spark):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "copy")] * 100,
        *[(None, "no id")] * 50,
    ]
    assignments = rows(
        assign_shards(
            with_conflicting_columns(make_documents(spark, corpus), "shard", "arc"), 24
        )
    )
    assert set(Counter(row["shard"] for row in assignments).values()) == {6, 7}
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(
        corpus
    )
    assert {(row["arc"], row["rank"], row["row"]) for row in assignments} == {
        ("extra",) * 3
    }
    assert_contiguous_slots(assignments)


def test_handles_tiny_tables_and_rejects_zero_shards(spark):
    assert rows(assign_shards(make_documents(spark, []), 24)) == []
    assert values(assign_shards(make_documents(spark, [(1, "a")] * 3), 24), "slot") == [
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="ring"):
        assign_shards(make_documents(spark, []), 0)


def test_assigns_shards_without_python_udfs_and_writes_partitioned_output(
    spark, output
):
    sharded_df = assign_shards(spark.range(40).toDF("doc_id"), 4)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    write_shards(sharded_df, output)
    assert values(spark.read.parquet(f"{output}/shard=3"), "slot") == list(range(10))
