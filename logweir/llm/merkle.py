"""Merkle tree fingerprints for documents, using only built-in Spark functions.

The root is the SHA-256 of the section hashes, each section hashes its paragraphs, and each
paragraph hashes its sentences. Equal roots therefore imply equal texts, and an edit changes only
its path to the root. Each line is a paragraph. Section boundaries are content-defined, based on
paragraph hashes, so inserting a paragraph does not shift all later sections.

Every node has a `hash` and a `chars` length that includes one separator after each sentence.
Non-leaf nodes also have `children`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    create_map,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from logweir.llm.frames import column, sanitize_text, with_struct_fields

_LEVELS = ("section", "paragraph", "sentence")
_SPACE_AFTER_SENTENCE = " (?<=[.!?] )"
_HASH_DIGITS = 64


def fingerprint(documents_df: DataFrame, paragraphs_per_section: int = 4) -> DataFrame:
    """Add each text's Merkle `tree`, and its root hash as `fingerprint`.

    Null text is treated as empty. Rows are hashed independently in linear time without a shuffle,
    so IDs, duplicates and empty inputs need no special handling.
    """
    tree = build_merkle_tree(sanitize_text(), paragraphs_per_section)
    trees_df = with_struct_fields(
        documents_df, struct(tree.alias("tree")), ["tree", "fingerprint"]
    )
    return trees_df.withColumn("fingerprint", col("tree.hash"))


def build_merkle_tree(text: Column, paragraphs_per_section: int = 4) -> Column:
    """Build the Merkle tree of a non-null text; `paragraphs_per_section` is an average."""

    def build_sentence(sentence: Column) -> Column:
        chars = length(sentence).cast("long") + 1
        return struct(_hash_node("sentence", sentence), chars.alias("chars"))

    def build_paragraph(line: Column) -> Column:
        return _build_parent_node(
            "paragraph", transform(split(line, _SPACE_AFTER_SENTENCE), build_sentence)
        )

    def build_sections(paragraphs: Column) -> Column:
        def is_section_end(position: Column) -> Column:
            hash_bucket = (
                crc32(element_at(paragraphs, position)["hash"]) % paragraphs_per_section
            )
            return (hash_bucket == 0) | (position == size(paragraphs))

        def build_section(ends: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            return _build_parent_node(
                "section", F.slice(paragraphs, prev_end + 1, ends[index] - prev_end)
            )

        section_ends = F.filter(sequence(lit(1), size(paragraphs)), is_section_end)
        return _let(
            section_ends,
            lambda ends: transform(ends, lambda _, i: build_section(ends, i)),
        )

    return _build_parent_node(
        "root", _let(transform(split(text, "\n"), build_paragraph), build_sections)
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Dice similarity of two trees' sentences, from 0 to 1.

    Equal root hashes short-circuit to 1. Otherwise each distinct sentence is weighted by its
    length, regardless of position.
    """

    def encode_leaves(tree: Column) -> Column:
        sentences = flatten(flatten(tree["children"]["children"])["children"])
        # Encode as strings: Spark intersects string arrays by hashing but struct arrays pairwise.
        return transform(
            sentences, lambda leaf: concat(leaf["hash"], leaf["chars"] - 1)
        )

    def sum_lengths(encoded_leaves: Column) -> Column:
        lengths = transform(
            encoded_leaves, lambda leaf: substr(leaf, lit(_HASH_DIGITS + 1))
        )
        return _array_sum(lengths.cast("array<long>"))

    def compute_dice(leaf_arrays: Column) -> Column:
        total = sum_lengths(array_distinct(leaf_arrays[0])) + sum_lengths(
            array_distinct(leaf_arrays[1])
        )
        return (
            2
            * sum_lengths(array_intersect(leaf_arrays[0], leaf_arrays[1]))
            / greatest(total, lit(1))
        )

    similarity = _let(array(encode_leaves(left), encode_leaves(right)), compute_dice)
    return when(left["hash"] == right["hash"], 1.0).otherwise(similarity)


def locate_edits(
    versions_df: DataFrame, old_col: str = "old_tree", new_col: str = "new_tree"
) -> DataFrame:
    """Return the changed sentences for each `doc_id` by traversing only the subtrees that differ.

    Each output row is a sentence found on only one `side` (`old` or `new`), with its `section`,
    `paragraph` and `sentence` indices (zero-based within the parent) and `start` and `end` offsets
    in code points. Text that was only moved or repeated is not an edit. Input rows are
    deduplicated, and rows with a null tree are skipped.
    """
    trees_by_side = create_map(lit("old"), column(old_col), lit("new"), column(new_col))
    root_hashes = array(column(old_col)["hash"], column(new_col)["hash"])
    nodes_df = (
        versions_df.select(
            "doc_id", root_hashes.alias("roots"), trees_by_side.alias("sides")
        )
        .filter("roots[0] != roots[1]")
        .dropDuplicates(["doc_id", "roots"])
        .selectExpr("doc_id", "roots", "explode(sides) AS (side, node)", "0L AS start")
    )
    path_cols = ["doc_id", "roots", "side"]
    hash_window = Window.partitionBy("doc_id", "roots", "node.hash")
    for level in _LEVELS:
        cumulative_chars = F.sum("node.chars").over(
            Window.partitionBy(*path_cols).orderBy(level)
        )
        nodes_df = (
            nodes_df.select(
                *path_cols, "start", posexplode("node.children").alias(level, "node")
            )
            .withColumn("start", col("start") + cumulative_chars - col("node.chars"))
            .withColumn(
                "alone",
                F.min("side").over(hash_window) == F.max("side").over(hash_window),
            )
            .filter("alone")
        )
        path_cols.append(level)
    return nodes_df.selectExpr(
        "doc_id", "side", *_LEVELS, "start", "start + node.chars - 1 AS end"
    )


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        digest = _hash_node(level, array_join(nodes["hash"], ""))
        return struct(
            digest, _array_sum(nodes["chars"]).alias("chars"), nodes.alias("children")
        )

    return _let(children, build_node)


def _hash_node(level: str, content: Column) -> Column:
    # Domain separation: the level prefix stops a sentence of hashes colliding with their parent.
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`, including in nested lambdas."""
    return transform(array(value), body)[0]
