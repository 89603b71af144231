"""Test that the pipeline cleans injected cases and preserves other rows. The password is fake."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import rows, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = Random(1)
    data_dir = str(tmp_path_factory.mktemp("planted"))
    texts = {doc_id: " ".join(generate_words(rng, 100)) for doc_id in range(20)}
    question = " ".join(generate_words(rng, 12))
    texts |= {
        20: None,
        21: "123 456",
        22: texts[0],
        23: f"{texts[1]} bake",
        24: f"{' '.join(generate_words(rng, 50))} {question}",
        25: f"{' '.join(generate_words(rng, 50))} password=bakelomi",
        26: " ".join(generate_words(rng, 4_000)),
    }
    corpus = [
        (doc_id, text, "one", None, text and len(text))
        for doc_id, text in texts.items()
    ]
    corpus += [corpus[2], (27, "\u0434\u043e\u043c \u043a\u043e\u0442", None, "web", 7)]
    spark.createDataFrame(corpus, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_cleans_expected_rows_and_preserves_schema(spark, planted):
    conflicting_columns = (
        "score",
        "lang_pred",
        "n_hit",
        "spans",
        "secrets",
        "kept",
        "length",
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{planted}/documents.parquet"), *conflicting_columns
    )
    expected_by_id = {row["doc_id"]: row for row in rows(docs_df)}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, planted).checkpoint()
        assert output_df.dtypes == docs_df.dtypes
        dropped_by_stage[name], docs_df = (
            set(values(docs_df, "doc_id")) - set(values(output_df, "doc_id")),
            output_df,
        )

    assert list(dropped_by_stage.values()) == [{20, 21, 27}, {22, 23}, {24}, set()]
    assert values(docs_df, "doc_id") == [*range(20), 25, 26]
    redacted = expected_by_id[25]["text"].replace("=bakelomi", "=[SECRET]")
    expected_by_id[25] |= {"text": redacted, "n_chars": len(redacted)}
    assert all(row == expected_by_id[row["doc_id"]] for row in rows(docs_df))


def test_end_to_end_run_packs_remaining_documents(spark, planted):
    packed_doc_ids = values(corpus_pipeline.run(spark, planted), "doc_id")
    assert set(packed_doc_ids) == {*range(20), 25, 26}
    assert packed_doc_ids.count(26) > 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, planted, stage):
    assert (
        rows(stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), planted)) == []
    )


def test_language_filter_only_drops_texts_without_letters_when_unlabelled(
    spark, planted
):
    docs_df = spark.createDataFrame(
        [(1, "word", *[None] * 3), (2, "1", *[None] * 3)], DOCUMENTS_SCHEMA
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, planted), "doc_id"
    ) == [1]
