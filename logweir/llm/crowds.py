"""Exact set similarity search for dense regions of the forest, using prefix filtering.

Shingles are ordered from rare to common. The overlap of two sets is bounded by either set's `rest`,
its shingle count from the first shared shingle onward, so only a short prefix of each set is
indexed (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Sets that
share only boilerplate have disjoint prefixes and never become candidates.

True near-duplicate clusters do share prefix shingles, but are not expanded into all pairs. Each
member is first compared with its shingle's hub. After that, only sets in different components are
paired, in candidate bands that grow 16x until all are covered. Most shingles are resolved before
their second band.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    mode,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from logweir.llm.frames import salted_join, checkpoint_small_table
from logweir.operators.joins import skew_join

_BAND_GROWTH = 16.0


def build_prefix_postings(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build inverted index postings for the prefix of each set (`node`, `shingles`).

    The smaller set of a pair needs enough `rest` to match a set of its own size. Only postings that
    qualify get a `band`, and the one with the largest fraction remaining is its shingle's `hub`.
    """
    occurrences = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = checkpoint_small_table(
        occurrences.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    postings = checkpoint_small_table(
        skew_join(occurrences, shared_shingles, ["shingle"], "count")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {threshold_pct} * size")
        .withColumn(
            "reach", expr(f"rest * {100 + threshold_pct} div {threshold_pct} - size")
        )
        .select("shingle", "node", "size", "reach")
    )

    # `reach` is the largest candidate size that can meet the threshold with an overlap of `rest`.
    is_leader = col("size") <= col("reach")
    centrality = when(is_leader, struct(col("reach") / col("size"), "node"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("members"),
        count_if(is_leader).alias("leaders"),
        F.max(centrality)["node"].alias("hub"),
        F.min(when(is_leader, col("size"))).alias("other_size"),
        F.max(when(is_leader, col("reach"))).alias("other_reach"),
    )
    candidate_shingles = checkpoint_small_table(
        shingle_stats.filter("members > 1 AND leaders > 0")
    )
    band = floor(log(_BAND_GROWTH, 1 + pmod(xxhash64("node"), col("leaders"))))
    return checkpoint_small_table(
        skew_join(postings, candidate_shingles, ["shingle"], "members")
        .filter(_passes_size_filter())
        .select(*postings.columns, "hub", when(is_leader, band).alias("band"))
    )


def find_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each `node` with the `other` set that is most often the hub of its shingles."""
    non_hub_postings = postings.filter("node != hub")
    return non_hub_postings.groupBy("node").agg(
        mode("hub", deterministic=True).alias("other")
    )


def find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of shingles that still span more than one `component`.

    Adds an `outside` flag, which is false only for postings in the component of the shingle's hub.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("members"),
        F.max(when(col("node") == col("hub"), col("component"))).alias("inner"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    return checkpoint_small_table(
        skew_join(
            postings,
            checkpoint_small_table(shingle_stats.filter("mixed")),
            ["shingle"],
            "members",
        )
        .withColumn("outside", col("component") != col("inner"))
        .drop("members", "inner", "mixed")
    )


def find_band_pairs(postings: DataFrame, band: int) -> DataFrame:
    """Generate candidate pairs between unresolved postings and the `other` sets in one band."""
    band_postings = postings.filter(col("band") == band).select(
        struct("shingle", "outside").alias("lane"),
        col("node").alias("other"),
        *[col(name).alias(f"other_{name}") for name in ("size", "reach", "component")],
    )
    # Members of the hub's component only probe `outside` postings, so they never join each other.
    probe_flags = explode(
        when(col("outside"), lit([True, False])).otherwise(lit([True]))
    )
    probes = postings.withColumn("outside", probe_flags).select(
        struct("shingle", "outside").alias("lane"), "node", "size", "reach", "component"
    )
    return (
        salted_join(probes, band_postings, "lane", "node", probes)
        .filter(_passes_size_filter() & (col("component") != col("other_component")))
        .filter("other_size < size OR other_size = size AND other < node")
        .select("node", "other")
    )


def _passes_size_filter() -> Column:
    return expr("size <= other_reach AND other_size <= reach")
