"""Test Merkle trees against a pure-Python reference, and edit detection by tree diffing."""

import re
import zlib
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from logweir.llm.merkle import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, values


def compute_merkle_root(text: str) -> str:
    def hash_node(level: str, *content: str) -> str:
        return sha256(f"{level}:{''.join(content)}".encode()).hexdigest()

    sections = [[]]
    for line in text.split("\n"):
        sentence_hashes = [
            hash_node("sentence", sentence)
            for sentence in re.split("(?<=[.!?]) ", line)
        ]
        sections[-1].append(hash_node("paragraph", *sentence_hashes))
        if zlib.crc32(sections[-1][-1].encode()) % 4 == 0:
            sections.append([])
    return hash_node(
        "root", *[hash_node("section", *section) for section in sections if section]
    )


def lines(count: int) -> list[str]:
    rng = Random(count)
    return [f"{' '.join(generate_words(rng, 5))}. Line {i}!" for i in range(count)]


def build_version_trees(spark, *version_pairs):
    versions_df = spark.createDataFrame(
        version_pairs, "doc_id long, old string, new string"
    )
    tree_columns = [
        build_merkle_tree(col(side)).alias(f"{side}_tree") for side in ("old", "new")
    ]
    return versions_df.select("doc_id", *tree_columns)


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a. b",
        "a.\nb",
        "a.  b",
        "a. b\n",
        "\n",
        "\n\n",
        "\n".join(lines(20_000)),
    ]
    df = make_documents(spark, [(None, text) for text in texts * 2])
    actual = rows(
        fingerprint(with_conflicting_columns(df, "tree", "fingerprint")).drop("tree")
    )
    assert len(actual) == 2 * len(texts)
    assert all(
        row["fingerprint"] == compute_merkle_root(row["text"] or "") for row in actual
    )
    assert len({row["fingerprint"] for row in actual}) == len(texts) - 1


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert rows(fingerprint(make_documents(spark, []))) == []


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    old_lines = lines(200)
    (trees,) = rows(
        build_version_trees(
            spark,
            (
                1,
                "\n".join(old_lines),
                "\n".join([*old_lines[:3], "New.", *old_lines[3:]]),
            ),
        )
    )
    old_hashes, new_hashes = (
        {node["hash"] for node in trees[name]["children"]} for name in list(trees)[1:]
    )
    assert len(old_hashes) > 25
    assert len(old_hashes - new_hashes) <= 1


def test_similarity_measures_overlap_of_distinct_sentences(spark):
    pairs = [
        ("aa. bbbb.", "aa. bbbb."),
        ("aa. bbbb.", "cccc.\naa. aa."),
        ("a", "b"),
        ("", "\n"),
    ]
    trees_df = build_version_trees(
        spark, *[(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    similarity_df = trees_df.select(
        "doc_id", tree_similarity(col("old_tree"), col("new_tree")).alias("alike")
    )
    assert dict(values(similarity_df, "doc_id", "alike")) == pytest.approx(
        {0: 1, 1: 6 / 16, 2: 0, 3: 0}
    )


def test_tree_diff_locates_edited_sentences(spark):
    old = "\n".join(["Caf\xe9 \U0001f600?", *lines(40)])
    new = old.replace("Line 7!", "Seven.").replace("Line 30!", "Line 30! Too")
    texts = {"old": old, "new": new}
    trees_df = build_version_trees(
        spark, (None, *texts.values()), (None, *texts.values()), (2, old, old)
    )
    edits = rows(locate_edits(with_conflicting_columns(trees_df, "side", "node")))
    changed = [
        (row["side"], texts[row["side"]][row["start"] : row["end"]]) for row in edits
    ]
    assert sorted(changed) == [
        ("new", "Seven."),
        ("new", "Too"),
        ("old", "Line 7!"),
    ]
    assert values(edits, "sentence") == [1, 1, 2]
