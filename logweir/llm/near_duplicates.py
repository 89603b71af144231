"""Near-duplicate clustering with LSH forest candidates and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. The forest generates candidate
pairs, and each node's best candidate is verified first. The remaining pairs, including those from
the exact search in oversized buckets, are verified only if they would merge two components.
Shingle sets are recomputed and shuffled only for nodes that appear in the candidates.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from logweir.llm import crowds
from logweir.llm.frames import (
    column,
    checkpoint_in_small_batches,
    salted_join,
    checkpoint_small_table,
)
from logweir.llm.lsh_forest import find_candidate_pairs, starting_depth
from logweir.llm.minhash import with_shingles, with_signature
from logweir.operators.components import connected_components
from logweir.operators.joins import broadcast_if_small, skew_join, left_join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their `shingle_words`-word shingles reach `percent` Jaccard similarity.

    The other fields tune the search. `miss` bounds the false negative rate for pairs exactly at
    the threshold, and an LSH bucket with more than `region_size` members is oversized.
    """

    percent: int = 80
    shingle_words: int = 5
    trees: int = 32
    miss: float = 1e-5
    region_size: int = 8


def find_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` (the IDs match) for each row.

    `component_id` is the minimum ID in the connected component, and is null only if all its IDs
    are null. Text is split on ASCII whitespace, ignoring ASCII case. A text shorter than a shingle
    counts as one shingle; a null text or one with no words has no shingles and matches nothing.
    Rows that share an ID are each compared using their own text.
    """
    return _assign_components(documents_df, config).select(
        "key.doc_id", col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row with the minimum ID per component, even if rows are duplicated."""
    duplicates_df = _assign_components(documents_df, config).filter("members > 1")
    keep_flags_df = checkpoint_small_table(
        duplicates_df.select("key", "component", "kept").distinct()
    )
    keyed_df = documents_df.select(
        _row_key(), struct(*map(column, documents_df.columns)).alias("row")
    )
    flagged_df = left_join_lookup(keyed_df, keep_flags_df, ["key"])
    representatives_df = flagged_df.filter("kept").dropDuplicates(["component"])
    return (
        flagged_df.filter("component IS NULL")
        .unionByName(representatives_df)
        .select("row.*")
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _assign_components(documents_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, `size`, `component`, component row count (`members`) and `kept`."""
    min_depth = starting_depth(config.percent, config.trees, config.miss)
    texts_df = documents_df.select(_row_key(), "text")
    signatures_df = checkpoint_in_small_batches(
        with_signature(texts_df, config.shingle_words, config.trees)
        .drop("text")
        .withColumn("node", monotonically_increasing_id())
        .withColumn("digest", expr("IF(size > 0, digest, binary(string(node)))"))
    )
    digest_groups_df = checkpoint_small_table(
        signatures_df.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min("key.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
    )
    nodes_df = signatures_df.filter("size > 0").join(
        digest_groups_df, "node", "left_semi"
    )
    candidates_df = checkpoint_small_table(
        find_candidate_pairs(
            nodes_df, config.percent, config.trees, min_depth, config.region_size
        )
    )

    candidate_keys_df = checkpoint_small_table(
        signatures_df.select("key", "node").join(
            _get_distinct_nodes(candidates_df), "node", "left_semi"
        )
    )
    candidate_texts_df = left_join_lookup(texts_df, candidate_keys_df, ["key"]).filter(
        "node IS NOT NULL"
    )
    shingles_df = with_shingles(candidate_texts_df, config.shingle_words).select(
        "node", "shingles"
    )
    labels_df = _cluster_candidates(
        candidates_df,
        checkpoint_small_table(shingles_df.dropDuplicates(["node"])),
        config.percent,
    )

    labelled_df = checkpoint_small_table(_with_component(digest_groups_df, labels_df))
    components_df = labelled_df.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.sum("copies").alias("members")
    )
    component_lookup_df = checkpoint_small_table(
        skew_join(
            labelled_df, checkpoint_small_table(components_df), ["component"], "members"
        )
    )
    assigned_df = skew_join(
        signatures_df.select("key", "size", "digest"),
        component_lookup_df,
        ["digest"],
        "copies",
    )
    return assigned_df.withColumn(
        "kept", col("key.doc_id").eqNullSafe(col("component_id"))
    )


def _cluster_candidates(
    candidates_df: DataFrame, shingles_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the `component` of every `node` with at least one verified match."""
    postings_df = crowds.build_prefix_postings(
        _get_sets_for_pairs(candidates_df.filter("other IS NULL"), shingles_df),
        threshold_pct,
    )
    best_candidates_df = (
        candidates_df.filter("other IS NOT NULL")
        .groupBy("node")
        .agg(max_by("other", "digits").alias("other"))
    )
    labels_df = _label_connected_components(
        _verify_pairs(
            best_candidates_df.union(crowds.find_hub_pairs(postings_df)),
            shingles_df,
            threshold_pct,
        )
    )

    required_df = _with_component(
        candidates_df.filter("required"), labels_df
    ).withColumnRenamed("component", "own")
    cross_component_df = (
        _with_component(required_df, labels_df, "other")
        .filter("own != component")
        .select("node", "other")
    )
    for band in count():
        postings_df = crowds.find_unresolved_postings(
            checkpoint_small_table(_with_component(postings_df, labels_df))
        )
        pairs_df = crowds.find_band_pairs(postings_df, band)
        edges_df = _verify_pairs(
            pairs_df if band else pairs_df.union(cross_component_df),
            shingles_df,
            threshold_pct,
        )
        if not edges_df.isEmpty():
            labels_df = _label_connected_components(edges_df.union(labels_df))
        if postings_df.filter(col("band") > band).isEmpty():
            return labels_df


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the (`node`, `other`) pairs that meet the Jaccard threshold; `other` may be skewed."""
    pairs_df = checkpoint_small_table(pairs_df.distinct())
    shingles_df = _get_sets_for_pairs(pairs_df, shingles_df)
    other_shingles_df = shingles_df.selectExpr(
        "node AS other", "shingles AS other_shingles"
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    return checkpoint_small_table(
        salted_join(
            pairs_df.join(shingles_df, "node"),
            other_shingles_df,
            "other",
            "node",
            pairs_df,
        )
        .filter((100 + threshold_pct) * intersection_size >= threshold_pct * total_size)
        .select("node", "other")
    )


def _get_distinct_nodes(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.selectExpr("explode(array(node, other)) AS node").dropna().distinct()
    )


def _get_sets_for_pairs(pairs_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Select the sets used by checkpointed pairs, broadcasting few IDs to avoid a shuffle."""
    return shingles_df.join(
        broadcast_if_small(_get_distinct_nodes(pairs_df)), "node", "left_semi"
    )


def _label_connected_components(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.selectExpr("string(node) AS node", "string(other) AS other")
    labels_df = connected_components(edges_df)
    return labels_df.selectExpr(
        "bigint(node) AS node", "bigint(component) AS component"
    )


def _with_component(
    df: DataFrame, labels_df: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Set each row's `component` from `labels_df`, defaulting to the node ID for isolated nodes."""
    joined_df = df.drop("component").join(
        labels_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component", coalesce("component", node_col))
