"""Test importance weights against exact n-gram counts and sampling against expected proportions."""

import math
import re
from collections import Counter
from random import Random

import pytest

from logweir.llm.importance import fit_log_ratios, gumbel_top_k, add_importance_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows, values


def ngrams(text: str | None) -> list:
    words = re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~ \t-\r]+", text or "")
    return words + [
        pair if pair[0] != pair[1] else () for pair in zip(words, words[1:])
    ]


def test_weights_match_unhashed_likelihood_ratio(spark):
    target_texts = ["the cat sat.", "the dog sat."]
    texts = [
        *target_texts,
        *target_texts,
        "buy buy now!!! go go",
        "the cat!!!",
        *EDGE_CASE_TEXTS,
    ]
    target_counts, raw_counts = (
        Counter(sum(map(ngrams, dataset), [])) for dataset in (target_texts, texts)
    )
    smoothed_ratios = {
        gram: (target_counts[gram] + 1)
        / (count * target_counts.total() / raw_counts.total() + 1)
        for gram, count in raw_counts.items()
    }
    normalizer = (
        sum(smoothed_ratios[gram] * count for gram, count in raw_counts.items())
        / raw_counts.total()
    )

    corpus = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "log_weight"
    )
    log_ratios = fit_log_ratios(
        make_documents(spark, enumerate(target_texts)), corpus, prior=1
    )
    for row in rows(add_importance_weights(corpus, log_ratios)):
        grams = ngrams(row["text"])
        assert row["n_features"] == len(grams)
        expected = sum(math.log(smoothed_ratios[gram] / normalizer) for gram in grams)
        assert row["log_weight"] == pytest.approx(expected, abs=0.03)


def test_selects_unlabelled_prose_over_low_quality_text(spark):
    rng = Random(1)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(300)]
    texts += [
        separator.join(generate_words(rng, 80))
        for separator in (" | ", "$$$ ")
        for _ in range(30)
    ]
    texts += [f"{word} " * 80 for word in generate_words(rng, 30)]
    corpus = make_documents(spark, enumerate(texts))
    weighted_df = add_importance_weights(
        corpus, fit_log_ratios(corpus.filter("doc_id < 100"), corpus)
    )
    assert values(gumbel_top_k(weighted_df, 300).filter("selected"), "doc_id") == list(
        range(300)
    )


def test_samples_rows_in_proportion_to_weights(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    first_sample, second_sample = (
        set(values(gumbel_top_k(weighted_df, 2_000, seed).filter("selected"), "doc_id"))
        for seed in (0, 1)
    )
    assert len(first_sample) == len(second_sample) == 2_000
    assert sum(doc_id % 2 for doc_id in first_sample) / 2_000 == pytest.approx(
        0.75, abs=0.04
    )
    assert len(first_sample & second_sample) < 200


def test_duplicates_and_nulls_are_ranked_without_gaps(spark):
    weights = [*[(1, 0.0)] * 5, (None, 900.0), (2, None)]
    df = spark.createDataFrame(weights, "doc_id long, log_weight double")
    ranked = rows(
        gumbel_top_k(with_conflicting_columns(df, "priority"), 3).orderBy("rank")
    )
    assert [(row["rank"], row["doc_id"]) for row in ranked] == [
        *enumerate([None, 1, 1, 1, 1, 1, 2])
    ]
    assert [row["selected"] for row in ranked] == [True] * 3 + [False] * 4


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = make_documents(spark, [])
    for raw_df in (empty_df, make_documents(spark, [(1, "some words")])):
        log_ratios = fit_log_ratios(empty_df, raw_df, buckets=64)
        assert log_ratios == pytest.approx([0] * 64)
    assert rows(gumbel_top_k(add_importance_weights(empty_df, log_ratios), 5)) == []
