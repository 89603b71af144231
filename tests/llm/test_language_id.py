"""Test language identification accuracy on held-out texts in synthetic languages."""

from random import Random

import numpy as np
import pytest

from logweir.llm import language_id
from logweir.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_filters,
    identify_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows, values

LABELLED_SCHEMA = "lang string, text string"


def get_syllables(language: int) -> str:
    """Sample 10 of 25 syllables for a language, so that languages overlap substantially."""
    pool = [consonant + vowel for consonant in "klmst" for vowel in "aeio\xfc"]
    return " ".join(Random(language).sample(pool, 10))


def generate_labelled_texts(
    rng: Random, n_languages: int, texts_per_language: int, n_words: int
) -> list[tuple[str, str]]:
    return [
        (
            f"l{language:02}",
            " ".join(generate_words(rng, n_words, get_syllables(language))),
        )
        for language in range(n_languages)
        for _ in range(texts_per_language)
    ]


def predict_languages(spark, filters, texts) -> list[tuple[str, float]]:
    predictions_df = identify_language(make_documents(spark, enumerate(texts)), filters)
    return [row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "score")]


@pytest.fixture(scope="module")
def filters(spark):
    """Fit filters on noisy and missing labels, with enough languages for a multi-byte bitmask."""
    examples = generate_labelled_texts(Random(1), 11, 30, 80)
    examples += [("l00", text) for _, text in examples[::40]] + [
        (None, "x"),
        ("l01", None),
    ]
    return fit_language_filters(
        with_conflicting_columns(
            spark.createDataFrame(examples, LABELLED_SCHEMA), "language"
        )
    )


def test_classifies_held_out_texts_case_insensitively(spark, filters):
    labels, texts = zip(*generate_labelled_texts(Random(2), 11, 20, 12))
    predictions = predict_languages(spark, filters, [text.upper() for text in texts])
    assert [language for language, _ in predictions] == list(labels)
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, filters
):
    combining_accent = "\u0301"
    cyrillic = "\u0434\u043e\u043c \u043a\u043e\u0442"
    predictions = predict_languages(
        spark, filters, [*EDGE_CASE_TEXTS, combining_accent, cyrillic]
    )
    assert [i for i, row in enumerate(predictions) if row == ("und", 0)] == [
        0,
        1,
        2,
        4,
        8,
    ]
    assert all(
        language in filters.languages
        for language, _ in predictions
        if language != "und"
    )
    assert predictions[-1][1] < 0.1


@pytest.mark.parametrize("block_chars", [1, 2, 7])
def test_ngrams_are_not_dropped_or_duplicated_at_block_boundaries(
    spark, filters, monkeypatch, block_chars
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a",
        "kalo ... xq",
        *dict(generate_labelled_texts(Random(5), 3, 1, 9)).values(),
    ]
    single_block_predictions = predict_languages(spark, filters, texts)
    monkeypatch.setattr(language_id, "_BLOCK_CHARS", block_chars)
    assert predict_languages(spark, filters, texts) == single_block_predictions


def test_prediction_is_independent_of_other_rows_and_columns(spark, filters):
    df = make_documents(
        spark,
        [(None, text) for edge_case in EDGE_CASE_TEXTS for text in (edge_case, "kalo")],
    )
    predictions = rows(
        identify_language(with_conflicting_columns(df, "lang", "score"), filters)
    )
    assert (
        len(
            {
                (row["lang_pred"], row["score"])
                for row in predictions
                if row["text"] == "kalo"
            }
        )
        == 1
    )


def test_false_positive_correction_discounts_saturated_filter(spark):
    rng = Random(3)
    high_entropy_texts = [
        "".join(rng.choices("bcdfghjnpqrvwxyz ", k=70)) for _ in range(150)
    ]
    examples = generate_labelled_texts(rng, 1, 20, 50) + [
        ("wide", text) for text in high_entropy_texts
    ]
    saturated_filters = fit_language_filters(
        spark.createDataFrame(examples, LABELLED_SCHEMA), row_bits=14
    )
    assert (
        dict(
            zip(saturated_filters.languages, saturated_filters.false_positive_rates())
        )["wide"]
        > 0.6
    )

    greek = "".join(rng.choices([" ", *map(chr, range(0x3B1, 0x3BA))], k=2_000))
    [(language, score)] = predict_languages(
        spark,
        saturated_filters,
        [generate_labelled_texts(rng, 1, 1, 330)[0][1] + greek],
    )
    assert (language, score) == ("l00", pytest.approx(0.5, abs=0.06))


def test_ties_break_alphabetically_and_training_sample_is_capped(spark):
    texts = [text for _, text in generate_labelled_texts(Random(4), 1, 300, 2)]
    df = spark.createDataFrame(
        [(label, text) for label in "ba" for text in texts], LABELLED_SCHEMA
    )
    full_filters, sampled_filters = (
        fit_language_filters(df, sample_size) for sample_size in (1_000, 5)
    )
    assert predict_languages(spark, full_filters, texts[:1]) == [("a", 1.0)]
    assert (
        0
        < np.count_nonzero(sampled_filters.table)
        < np.count_nonzero(full_filters.table) / 2
    )


def test_accepts_empty_training_set_and_rejects_too_many_languages(spark):
    empty_filters = fit_language_filters(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_filters, ["word"]) == [("und", 0)]
    assert predict_languages(spark, empty_filters, []) == []
    with pytest.raises(ValueError, match="languages"):
        fit_language_filters(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
        )
