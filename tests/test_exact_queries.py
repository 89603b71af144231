"""Test that every exact query matches its reference SQL run in DuckDB."""

import pytest

from logweir.queries import files, traffic
from logweir.queries.catalog import named_queries, sql_statements
from tests.support import assert_same_rows, rows, run_sql

SQL_STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    actual_df = named_queries()[name](spark, tables)
    expected = run_sql(SQL_STATEMENTS[name], tables)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_status_class_report_is_sorted_with_nulls_last(spark, typical_tables):
    report = rows(files.batch_log_analysis(spark, typical_tables))
    assert [row["status_group"] for row in report] == ["2xx", "3xx", "4xx", "5xx", None]


def test_status_summary_is_sorted_by_status(spark, awkward_tables):
    statuses = [
        row["status"] for row in rows(traffic.status_summary(spark, awkward_tables))
    ]
    assert statuses == sorted(statuses)
