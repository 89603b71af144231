"""Test near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from logweir.llm import crowds
from logweir.llm.frames import salted_join
from logweir.llm.lsh_forest import find_candidate_pairs, starting_depth
from logweir.llm.minhash import with_shingles, with_signature
from logweir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, values


def get_shingles(text: str | None) -> set:
    words = split_on_whitespace(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def deduplicate_brute_force(corpus, threshold_percent) -> list[dict]:
    shingle_sets = [get_shingles(text) for _, text in corpus]
    groups = [{i} for i in range(len(corpus))]
    for left, right in combinations(range(len(corpus)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
            and groups[left] is not groups[right]
        ):
            groups[left] |= groups[right]
            for member in groups[right]:
                groups[member] = groups[left]
    component_ids = [
        min({corpus[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=component_id,
            kept=doc_id == component_id,
        )
        for (doc_id, _), shingles, component_id in zip(
            corpus, shingle_sets, component_ids
        )
    ]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def build_edge_case_corpus() -> list[tuple]:
    rng = Random(4)
    original, omitted_original, boilerplate, chain_words, base = (
        generate_words(rng, n) for n in (140, 140, 104, 400, 104)
    )
    doc_groups = [
        # Variants similar to the original but not each other, then variants with no original.
        [*[replace_random_words(rng, original, 2) for _ in range(120)], original],
        [
            replace_random_words(rng, omitted_original, rng.randint(1, 3))
            for _ in range(120)
        ],
        [boilerplate + generate_words(rng, rng.randint(6, 30)) for _ in range(120)],
        # A transitive chain, then pairs exactly at and just below both Jaccard thresholds.
        [chain_words[start : start + 100] for start in range(0, 300, 6)],
        [base, base[:89]],
        *[
            [text, text[:size]]
            for size in (88, 84, 83)
            for text in [generate_words(rng, 104)]
        ],
        [generate_words(rng, rng.randint(1, 80)) for _ in range(60)],
    ]
    texts = [" ".join(words) for group in doc_groups for words in group]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "A\tb",
        "a b c",
        "\xc9",
        "\xe9",
        "go " * 9,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5, texts[5]),
        (6, texts[7]),
        (None, texts[8]),
        (None, "alone"),
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    corpus = build_edge_case_corpus()
    actual_df = find_near_duplicates(
        make_documents(spark, corpus), SimilarityConfig(percent)
    )
    assert_same_rows(actual_df, deduplicate_brute_force(corpus, percent))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(generate_words(Random(1), 100))
    corpus = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, "other"),
        (5, None),
        (6, ""),
    ]
    df = with_conflicting_columns(
        make_documents(spark, corpus), "component", "kept", "node", "digest"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (2, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(make_documents(spark, []))) == []


def test_shared_boilerplate_yields_few_candidate_pairs_and_no_postings(spark):
    rng = Random(5)
    boilerplate = generate_words(rng, 104)
    texts = [" ".join(boilerplate + generate_words(rng, 14)) for _ in range(600)]
    corpus = make_documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "node")
    candidates = rows(find_candidate_pairs(with_signature(corpus, 5, 4), 85, 4, 2, 8))
    assert sum(row["other"] is None for row in candidates) > 550
    assert sum(row["other"] is not None for row in candidates) < 4 * 600
    assert crowds.build_prefix_postings(with_shingles(corpus, 5), 85).isEmpty()


def test_starting_depth_increases_with_threshold():
    assert [starting_depth(percent, 32, 1e-5) for percent in (50, 80, 85, 100)] == [
        1,
        5,
        7,
        15,
    ]
    with pytest.raises(ValueError, match="trees"):
        starting_depth(10, 32, 1e-5)


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", "id", skewed_df),
        skewed_df.join(lookup_df, "key"),
    )
