"""Test the FM-index against naive search, and contamination against brute-force n-gram matching."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.decontamination import find_contamination
from logweir.llm.fm_index import FmIndex, WaveletTree, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows

SYMBOLS = st.lists(st.integers(1, 3) | st.just(70_000), max_size=150)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@settings(deadline=None, database=None, max_examples=50)
@given(SYMBOLS, st.integers(1, 3))
def test_suffixes_are_sorted(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_wavelet_tree_returns_symbols_and_ranks():
    symbols = np.random.default_rng(1).choice([0, 1, 2, 5, 11], 192)
    tree = WaveletTree(symbols)
    positions = np.arange(len(symbols))
    actual_symbols, ranks = tree.read(positions)
    assert actual_symbols.tolist() == symbols.tolist()
    assert ranks.tolist() == [
        (symbols[:pos] == symbols[pos]).sum() for pos in positions
    ]
    assert (
        tree.rank(np.arange(12), np.full(12, 192)).tolist()
        == np.bincount(symbols).tolist()
    )


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(-1, 4), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FmIndex(np.array(text, int), sample_step=5)
    (row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def decontaminate_brute_force(doc_id, text, items, ngram_size) -> dict:
    matches = list(WORD.finditer(ascii_lower(text)))
    words, hit_positions, item_ids = [match[0] for match in matches], set(), set()
    for item_id, item_text in items:
        item_words = WORD.findall(ascii_lower(item_text))
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + length])
            for pos in range(len(item_words) - length + 1)
            if item_words
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + length]) in ngrams:
                hit_positions |= set(range(pos, pos + length))
                item_ids |= {str(item_id)} - {"None"}
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + offset not in hit_positions)
        for offset in (-1, 1)
    )
    spans = [
        dict(
            start=matches[first].start(),
            end=matches[last].end(),
            first_word=first,
            n_words=last - first + 1,
        )
        for first, last in zip(span_starts, span_ends)
    ]
    kept_text = text
    for span in reversed(spans):
        kept_text = kept_text[: span["start"]] + kept_text[span["end"] :]
    contamination = dict(
        n_words=len(words),
        n_hit=len(hit_positions),
        item_ids=sorted(item_ids),
        spans=spans,
    )
    return dict(doc_id=doc_id, text=text, **contamination, kept_text=kept_text)


@pytest.mark.parametrize(
    ("window", "sizes"), [(10, {}), (4, {"shard_bytes": 900, "block_bytes": 400})]
)
def test_contamination_matches_brute_force(spark, window, sizes):
    rng = Random(2)
    passages = [generate_words(rng, 25) for _ in range(5)]
    items = [(index + 8, " ".join(words)) for index, words in enumerate(passages)]
    items += [
        items[0],
        (2, items[1][1]),
        (8, "CAF\xe9!"),
        (None, "word"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        " ".join(
            [
                *generate_words(rng, 9),
                ", ".join(words[3 : 3 + length]).upper(),
                *generate_words(rng, 9),
            ]
        )
        for words in passages
        for length in (3, 9, 10, 22)
    ]
    texts += [
        " \xe9 ".join(" ".join(words) for words in passages * 40),
        *EDGE_CASE_TEXTS,
    ]
    # An n-gram must not match across a document boundary.
    texts += [" ".join(passages[0][:3]), " ".join(passages[0][3:12])] * 3
    corpus = [*enumerate(texts), (3, texts[3]), (None, texts[7])]

    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        make_documents(spark, corpus), benchmark_df, window, **sizes
    )
    assert_same_rows(
        result_df, [decontaminate_brute_force(*row, items, window) for row in corpus]
    )


def test_handles_empty_tables_and_conflicting_columns(spark):
    benchmark_df = with_conflicting_columns(
        make_documents(spark, [(1, "a b")]).toDF("item_id", "text")
    )
    corpus_df = with_conflicting_columns(
        make_documents(spark, [(1, "a b c")]), "spans", "N_HIT"
    )
    assert rows(find_contamination(make_documents(spark, []), benchmark_df)) == []
    assert (
        rows(find_contamination(corpus_df, benchmark_df.limit(0)))[0]["kept_text"]
        == "a b c"
    )
    (result,) = rows(find_contamination(corpus_df, benchmark_df))
    assert (result["n_hit"], result["kept_text"], result["odd.`name`"]) == (
        2,
        " c",
        "extra",
    )


def test_corpus_is_searched_once_without_shuffle(spark, typical_tables):
    corpus_df, benchmark_df = (
        spark.read.parquet(f"{typical_tables}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(
        find_contamination(corpus_df, benchmark_df).filter("n_hit = 0").select("doc_id")
    )
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
