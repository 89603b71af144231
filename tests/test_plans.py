"""Tests for physical plan properties that matter at scale but do not show on small datasets."""

import re

import pytest

from logweir.functions.times import DAY
from logweir.plans import snapshots
from logweir.plans.files import observed_fields
from logweir.queries import files, quality, traffic, windows
from logweir.sources.batch_tables import AppendTable
from logweir.sources.jsonl import line_records
from logweir.sources.periods import Periods
from logweir.sources.tables import read_table, materialize_parquet
from tests.support import get_physical_plan, values


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def test_clean_log_pushes_down_filters_and_shuffles_once(spark, typical_tables):
    plan = get_physical_plan(quality.clean_log(spark, typical_tables))
    assert "LessThanOrEqual(status,599)" in get_pushed_filters(plan)
    assert "LessThanOrEqual(response_time,60.0)" in get_pushed_filters(plan)
    assert count_operators(plan, "Exchange") == 1
    assert "partial_min" in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.address_checks, "remote_addr:string"),
        (traffic.status_class_coverage, "status:int"),
        (traffic.path_status_profile, "request:string,status:int,ts:timestamp"),
    ],
)
def test_scan_prunes_unused_columns(spark, typical_tables, query, columns):
    plan = get_physical_plan(query(spark, typical_tables))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]


def test_json_is_parsed_once_regardless_of_downstream_operations(spark, typical_tables):
    lines_df = read_table(spark, typical_tables, "log_lines")
    filtered_df = line_records(lines_df).filter("status = 200 AND ts IS NOT NULL")
    assert get_physical_plan(filtered_df).count("parseJson") == 1
    assert get_physical_plan(observed_fields(lines_df)).count("parseJson") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, typical_tables):
    assert "10, Partial" in get_physical_plan(
        traffic.top_paths_by_hour(spark, typical_tables)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        traffic.top_paths(spark, typical_tables)
    )


def test_shard_lookup_uses_broadcast_join(spark, typical_tables):
    plan = get_physical_plan(traffic.shard_traffic(spark, typical_tables))
    assert count_operators(plan, "BroadcastHashJoin") == 1
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "query", [windows.late_record_audit, windows.requests_last_minute]
)
def test_raw_records_are_not_moved_to_single_partition(spark, typical_tables, query):
    plan = get_physical_plan(query(spark, typical_tables))
    single_partition_inputs = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: (?:SinglePartition|1\n)", plan
    )
    assert single_partition_inputs
    assert not any("entry_id" in columns for columns in single_partition_inputs)


def test_trailing_window_stats_shuffles_once(spark, typical_tables):
    plan = get_physical_plan(windows.trailing_window_stats(spark, typical_tables))
    assert count_operators(plan, "Exchange") == 1


@pytest.mark.parametrize("count", [1, 5_000])
def test_scan_is_pruned_to_affected_day_partitions_and_periods(spark, output, count):
    append_table = AppendTable(spark, output, {"period": "bigint"})
    append_table.write(spark.range(0, 30 * DAY, 10, 1).toDF("period"), 0)
    expected = range(10 * DAY, 10 * DAY + 50 * count, 50)
    affected_periods = Periods.of(
        spark.range(expected.start, expected.stop, expected.step).toDF("period"), 10
    )
    pruned_df = append_table.read(where=affected_periods.nearby())

    plan = get_physical_plan(pruned_df)
    assert re.search(r"PartitionFilters: .*day#\d+L (= 10|IN \(10,11,12\))", plan)
    assert f"LessThanOrEqual(period,{expected[-1]})" in get_pushed_filters(plan)
    assert pruned_df.count() <= 5 * count
    assert values(
        pruned_df.join(affected_periods.exactly(), "period", "semi"), "period"
    ) == list(expected)


def test_sliding_snapshots_use_at_most_six_shuffles(spark, typical_tables, output):
    log_df = read_table(spark, typical_tables, "access_log").selectExpr(
        "*", "entry_id % 99 AS pane"
    )
    aggregated_df = materialize_parquet(snapshots.pre_aggregate(log_df, "pane"), output)
    assert (
        count_operators(
            get_physical_plan(snapshots.sliding_snapshots(aggregated_df, 300, 10)),
            "Exchange",
        )
        <= 6
    )


@pytest.mark.parametrize(
    "query",
    [
        traffic.top_paths,
        traffic.top_paths_by_hour,
        traffic.status_distribution_by_minute,
        traffic.client_sessions,
        quality.collector_quality_by_hour,
    ],
)
def test_raw_log_is_hash_aggregated_without_sort(
    spark, typical_tables, query, monkeypatch
):
    plan_trees = []

    def capture_plan(df):
        plan_trees.append(get_physical_plan(df).split("\n\n")[0])
        return df

    monkeypatch.setattr(
        "logweir.plans.clients.checkpoint", lambda df: capture_plan(df).checkpoint()
    )
    capture_plan(query(spark, typical_tables))
    operators = " ".join(re.findall(r"- (?:Scan )?(\w+)", "".join(plan_trees)))
    assert set(re.findall(r"(\w+) (?:(?:Filter|Project) )*parquet", operators)) == {
        "HashAggregate"
    }


def test_jsonl_records_does_not_reparse_imported_lines(spark, typical_tables):
    assert "parseJson" not in get_physical_plan(
        files.jsonl_records(spark, typical_tables)
    )
