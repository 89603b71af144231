"""Test that query results are unchanged when recomputed after executor data loss."""

from collections import Counter

import pytest
from pyspark.sql import SparkSession

from logweir.llm import queries

SHUFFLING_QUERIES = [
    queries.quality_sample,
    queries.balanced_shards,
    queries.packed_sequences,
    queries.near_duplicate_groups,
    queries.repeated_passages,
]


def simulate_executor_data_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and unpersist all RDDs on a local session's only executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_recomputation_after_executor_data_loss_is_deterministic(
    spark, corpus_tables, query
):
    result = query(spark, corpus_tables)
    before = Counter(result.collect())
    simulate_executor_data_loss(spark)
    assert before and Counter(result.collect()) == before
