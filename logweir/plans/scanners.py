"""Detection of scans distributed across many client addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from logweir.functions.columns import null_to_false
from logweir.functions.paths import lenient_path
from logweir.operators.components import connected_components
from logweir.operators.joins import skew_join
from logweir.sources.workspace import checkpoint


def scanner_groups(log: DataFrame) -> DataFrame:
    """Group addresses linked, directly or transitively, by requests for the same dead paths.

    A path is dead if it has returned 404 and never 200-399. Each address is linked only to the
    minimum address for that path, which gives the same connected components as linking all pairs.
    """
    probes = checkpoint(_find_dead_path_requests(log))
    components = connected_components(
        probes.selectExpr("remote_addr AS node", "first_addr AS other")
    )
    members = (
        probes.groupBy("remote_addr")
        .agg(count("*").alias("dead_paths"))
        .join(components.withColumnRenamed("node", "remote_addr"), "remote_addr")
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_addr"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"], "group_size").drop("component")


def _find_dead_path_requests(log: DataFrame) -> DataFrame:
    """Return one row per dead path and requesting address, with the path's minimum address."""
    is_served = null_to_false(col("status").between(200, 399))
    # Null out the address of successful requests so they aggregate into one row per path.
    client_addr = when(~is_served, col("remote_addr")).alias("remote_addr")
    request_counts = checkpoint(
        log.groupBy(lenient_path().alias("path"), client_addr).agg(
            count_if(col("status") == 404).alias("missing"),
            count_if(is_served).alias("served"),
        )
    )
    path_stats = checkpoint(
        request_counts.groupBy("path").agg(
            expr("sum(missing) > 0 AND sum(served) = 0").alias("is_dead"),
            F.min("remote_addr").alias("first_addr"),
            count("remote_addr").alias("visitors"),
        )
    )
    return (
        skew_join(
            request_counts.filter(isnotnull("remote_addr")),
            path_stats,
            ["path"],
            "visitors",
        )
        .filter("is_dead")
        .select("remote_addr", "first_addr")
    )
