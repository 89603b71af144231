"""Test repeated passage removal against brute-force sliding window counts."""

import re
from collections import Counter
from random import Random

import pytest

from logweir.llm.repeats import remove_repeats
from logweir.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows


def find_repeats_brute_force(corpus, window_size) -> list[dict]:
    def get_ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in corpus for ngram in get_ngrams(split_on_whitespace(text))
    )
    expected = []
    for doc_id, text in corpus:
        words = split_on_whitespace(text)
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                n_removed=len(removed_indices),
                kept=remaining_words,
            )
        )
    return expected


@pytest.mark.parametrize(("window", "seed"), [(35, 9), (12, 2), (3, 9)])
def test_removal_matches_brute_force(spark, window, seed):
    rng = Random(window)
    texts = []
    for length in (window - 1, window, window + 1, 3 * window):
        passage = generate_words(rng, length)
        texts.append(" ".join([*passage, "first", *generate_words(rng, 50)]))
        texts.append("\n\t".join([*generate_words(rng, 50), "second", *passage]))
    intra_doc_repeat = generate_words(rng, window)
    texts += [
        " ".join([*intra_doc_repeat, "between", *intra_doc_repeat]),
        " ".join(intra_doc_repeat).upper(),
    ]
    texts += [
        "la " * window,
        "lo " * (window + 1),
        "tic tac " * 30_000,
        *EDGE_CASE_TEXTS,
    ]
    # With a two-word vocabulary, nearly every seed n-gram repeats but few long windows do.
    texts += [" ".join(rng.choices("ab", k=120)) for _ in range(20)]
    unique_text, duplicate_text = (" ".join(generate_words(rng, 60)) for _ in range(2))
    corpus = [
        *enumerate(texts),
        (0, unique_text),
        (None, duplicate_text),
        (None, duplicate_text),
    ]

    actual = [
        {name: row[name] for name in ("doc_id", "n_words", "n_removed")}
        | {"kept": split_on_whitespace(row["kept_text"])}
        for row in rows(remove_repeats(make_documents(spark, corpus), window, seed))
    ]
    assert_same_rows(actual, find_repeats_brute_force(corpus, window))


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    corpus = make_documents(spark, [(1, "\xe9\ta b\n\nc"), (2, "a b"), (3, None)])
    cleaned_df = remove_repeats(
        with_conflicting_columns(corpus, "dropped", "spans"), window=2
    )
    first, second, third = rows(cleaned_df.orderBy("doc_id"))
    assert [row["kept_text"] for row in (first, second, third)] == [
        "\xe9\t\n\nc",
        "",
        None,
    ]
    assert first["spans"] == [dict(start=2, end=5, first_word=1, n_words=2)]
    assert (first["dropped"], first["key"], first["odd.`name`"]) == ("extra",) * 3


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(make_documents(spark, []))) == []


def test_text_shuffle_is_reused_across_levels(spark, typical_tables):
    corpus = spark.read.parquet(f"{typical_tables}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_repeats(corpus)
        cleaned_df.collect()
    final_plan = get_physical_plan(cleaned_df).split("== Initial Plan ==")[0]
    assert len(re.findall("Scan parquet", final_plan)) == 2
    assert len(re.findall("MapInArrow", final_plan)) == 3
