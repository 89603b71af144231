"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when

from logweir.operators import joins, ordered, percentiles, trailing
from logweir.operators.components import connected_components
from logweir.operators.trailing import trailing_snapshots
from logweir.plans.snapshots import trailing_window_stats
from tests.support import (
    Record,
    assert_same_rows,
    timestamp_at,
    make_log_entry,
    path_of,
    get_physical_plan,
    rows,
    table,
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(2)
    keys = ["hot"] * 20 + [None, None, *"abcdefgh"]
    data = [(rng.choice(keys), row_id, rng.randint(-9, 40)) for row_id in range(3_000)]
    return spark.createDataFrame(
        [*data, ("z", 3_000, None)], "key string, id long, value long"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
def test_running_aggregates_match_native_window_functions(skewed, keys):
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)).alias("sum"),
        F.max("value").over(preceding_window).alias("max"),
        coalesce(F.sum("value").over(group_window), lit(0)).alias("total"),
        F.min("value").over(group_window).alias("least"),
    )
    result = ordered.with_sliced_running_aggregates(
        ordered.assign_slices(skewed, [*keys, "id"], 11),
        keys,
        ["id"],
        sum=ordered.sum_before("value"),
        max=ordered.max_before("value"),
        total=ordered.group_sum("value"),
        least=ordered.group_min("value"),
    )
    assert_same_rows(result.drop(ordered.SLICE, ordered.OPENS_SLICE), expected)


def test_slices_split_a_hot_key_evenly(skewed):
    sizes = rows(
        ordered.assign_slices(skewed, ["key", "id"], 10).groupBy(ordered.SLICE).count()
    )
    assert len(sizes) == 10
    assert max(row["count"] for row in sizes) < 600


def test_chained_running_aggregates_use_one_task_per_slice(skewed):
    sliced_df = ordered.assign_slices(skewed, ["key", "id"], 4)
    first_pass_df = ordered.with_sliced_running_aggregates(
        sliced_df, ["key"], ["id"], least=ordered.group_min("value")
    )
    # Unlike `spark_partition_id`, this detects when one task reads multiple partitions.
    task_partition_id = expr(
        "int(reflect('org.apache.spark.TaskContext', 'getPartitionId'))"
    )
    excess = when(task_partition_id == col(ordered.SLICE), col("value") - col("least"))
    guarded_df = first_pass_df.withColumn(
        "excess", excess.otherwise(raise_error("Slices share a task"))
    )
    result = ordered.with_sliced_running_aggregates(
        guarded_df, ["key"], ["id"], sum=ordered.sum_before("excess")
    )

    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.withColumn(
        "excess", col("value") - F.min("value").over(group_window)
    ).select(
        "id", coalesce(F.sum("excess").over(preceding_window), lit(0)).alias("sum")
    )
    assert_same_rows(result.select("id", "sum"), expected)


def test_trailing_sums_span_block_boundaries_and_gaps(spark):
    rng = Random(3)
    positions = {
        boundary + rng.randint(-60, 60)
        for boundary in (0, 50_000, 10**9)
        for _ in range(80)
    }
    values = {position: rng.randint(-5, 50) for position in positions}
    source_df = spark.createDataFrame(list(values.items()), "position long, value long")
    result = ordered.with_trailing_sums(
        source_df, "position", own=("value", 1), wide=("value", 25)
    )
    expected = [
        {
            "position": position,
            "value": value,
            "own": value,
            "wide": sum(values.get(position - lag, 0) for lag in range(25)),
        }
        for position, value in values.items()
    ]
    assert_same_rows(result, expected)


def test_percentiles_match_python_reference(spark):
    rng = Random(4)
    groups = {
        size: sorted(rng.randrange(size + 3) / 8 for _ in range(size))
        for size in (1, 2, 19, 20, 21, 100, 2_000)
    }
    pairs = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    ranked_df = percentiles.rank_values(
        spark.createDataFrame(pairs, "n long, x double"), ["n"], "x"
    )
    result = ranked_df.groupBy("n").agg(
        percentiles.mean().alias("mean"),
        percentiles.median().alias("median"),
        percentiles.nearest_rank(95).alias("p95"),
    )
    expected = [
        {
            "n": size,
            "mean": statistics.fmean(values),
            "median": statistics.median(values),
            "p95": values[int(size * 0.95)],
        }
        for size, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_skew_join_matches_inner_join(skewed):
    non_null_df = skewed.dropna(subset="key")
    lookup_df = non_null_df.groupBy("key").count()
    result = joins.skew_join(non_null_df, lookup_df, ["key"], "count", hot_keys=2)
    assert_same_rows(result, non_null_df.join(lookup_df, "key"))


@pytest.mark.parametrize("max_bytes", [0, 1_000], ids=["too large", "small"])
def test_lookup_matches_left_join(spark, skewed, max_bytes):
    non_null_df = skewed.dropna(subset="key")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("b", None), ("unused", 3)], "key string, found int"
    )
    result = joins.left_join_lookup(non_null_df, lookup_df, ["key"], max_bytes)
    assert_same_rows(result, non_null_df.join(lookup_df, "key", "left"))


def test_broadcasts_only_within_size_threshold(skewed):
    def get_join_plan(max_bytes: int) -> str:
        return get_physical_plan(
            skewed.join(joins.broadcast_if_small(skewed, max_bytes), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10**6)
    assert "BroadcastHashJoin" not in get_join_plan(10**3)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = [f"c{n}" for n in rng.sample(range(10_000), 1_500)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", f"s{n}") for n in range(1_500)],
        ("alone", "alone"),
    ]
    edges += [(f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(450)]
    expected = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        small, large = sorted([expected[left], expected[right]], key=len)
        large |= small
        expected |= dict.fromkeys(small, large)

    labels = rows(
        connected_components(spark.createDataFrame(edges, ["node", "other"]), 5)
    )
    components = defaultdict(set)
    for row in labels:
        components[row["component"]].add(row["node"])
    assert len(labels) == len(expected)
    assert all(nodes == expected[label] for label, nodes in components.items())


def compute_expected_snapshot(frame: list[Record]) -> Record:
    response_times = sorted(row["response_time"] for row in frame)
    status_counts = sorted(Counter(row["status"] for row in frame).items())
    path_counts = Counter(row["path"] for row in frame)
    top_path = min(path_counts, key=lambda path: (-path_counts[path], path))
    return {
        "total_requests": len(frame),
        "status_distribution": [
            {"status": code, "count": count} for code, count in status_counts
        ],
        "top_path": top_path,
        "top_path_count": path_counts[top_path],
        "avg_response_time": math.fsum(response_times) / len(response_times),
        "p95_response_time": response_times[int(0.95 * len(response_times))],
    }


@pytest.mark.parametrize(
    ("seconds", "slice_events"),
    [(0, 10_000), (3, 10_000), (40, 50), (1_000, 90)],
    ids=[
        "instant frames",
        "short frames",
        "frames over many slices",
        "one growing frame",
    ],
)
def test_trailing_snapshots_match_brute_force(spark, seconds, slice_events):
    rng = Random(seconds)
    records = [
        {
            "entry_id": entry_id,
            "received_at": timestamp_at(
                rng.choice([50, rng.randrange(200), rng.uniform(0, 200)])
            ),
            "status": rng.choice([200, 200, 404, 500, 0]),
            "path": f"/{rng.randrange(rng.choice([4, 60]))}",
            "response_time": rng.choice([0.1, -1.0, rng.random(), rng.expovariate(1)]),
        }
        for entry_id in rng.sample(range(5_000), 600)
    ]
    records[0]["response_time"] = 1e30
    records.sort(key=lambda row: (row["received_at"], row["entry_id"]))
    expected = []
    for index, row in enumerate(records):
        frame_start = row["received_at"] - timedelta(seconds=seconds)
        frame = [
            other
            for other in records[: index + 1]
            if other["received_at"] >= frame_start
        ]
        expected.append(
            {"entry_id": row["entry_id"], **compute_expected_snapshot(frame)}
        )

    schema = "entry_id long, received_at timestamp, status int, path string, response_time double"
    result = trailing_snapshots(
        spark.createDataFrame(records, schema), seconds, slice_events
    )
    assert_same_rows(result, expected)


@pytest.fixture
def dealt(monkeypatch) -> list:
    """Capture the DataFrames that `trailing_snapshots` shuffles for per-slice processing."""
    captured_dfs = []

    def capture_shuffle_input(sliced_df):
        captured_dfs.append(sliced_df)
        return ordered.deal_slices(sliced_df)

    monkeypatch.setattr(trailing, "deal_slices", capture_shuffle_input)
    return captured_dfs


def test_record_added_and_evicted_within_one_slice_is_shuffled_once(spark, dealt):
    log_df = table(
        spark, "access_log", [make_log_entry(second, second) for second in range(2_000)]
    )
    trailing_window_stats(log_df, seconds=5, slice_events=900)
    assert 2_000 < dealt[0].count() < 2_100


def test_slice_size_stays_bounded_when_burst_enters_and_exits_window(spark, dealt):
    arrivals = [*[50] * 900, *range(0, 1_000, 10)]
    log_df = table(
        spark,
        "access_log",
        [make_log_entry(*arrival) for arrival in enumerate(arrivals)],
    )
    trailing_window_stats(log_df, slice_events=90)
    sizes = rows(dealt[0].filter("entry_id IS NOT NULL").groupBy(ordered.SLICE).count())
    assert max(row["count"] for row in sizes) <= 90


@pytest.mark.parametrize(("count", "slice_events"), [(0, 20), (80, 20), (80, 10_000)])
def test_trailing_frames_count_duplicates_and_records_with_null_fields(
    spark, count, slice_events
):
    rng, records = Random(6), []
    null_fields = dict.fromkeys(["request", "status", "response_time"])
    for entry_id in range(count):
        populated_fields = {
            "request": f"GET /{entry_id % 3}",
            "response_time": rng.random(),
        }
        row = make_log_entry(
            entry_id,
            entry_id // 8 * 100,
            **rng.choice([null_fields, populated_fields, populated_fields]),
        )
        records += [row] * rng.choice([1, 1, 2, 7])
    normalized = [
        row
        | {"path": path_of(row), "status": row["status"] or 0}
        | {"response_time": row["response_time"] or 0.0}
        for row in records
    ]
    expected = []
    for index, row in enumerate(normalized):
        frame_start = row["received_at"] - timedelta(seconds=300)
        frame = [
            other
            for other in normalized[: index + 1]
            if other["received_at"] >= frame_start
        ]
        expected.append(
            {"entry_id": row["entry_id"], **compute_expected_snapshot(frame)}
        )
    result = trailing_window_stats(
        table(spark, "access_log", records), 300, slice_events
    )
    assert_same_rows(result, expected)
