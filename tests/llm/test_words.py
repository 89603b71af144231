"""Test vectorized word tokenization against reference regexes on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.arrays import window_hashes
from logweir.llm.frames import chunks
from logweir.llm.words import ALPHANUMERIC, WORDS_AND_PUNCTUATION, Words
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, split_on_whitespace

TEXTS = st.lists(st.text("aAb1 \t\n,\0\xe9\U0001f600", max_size=60), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    codes, vocabulary = words.encoded()
    flat_words = vocabulary.take(codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(Words(sliced)) == [split_on_whitespace(text) for text in texts]
    assert to_word_lists(Words(sliced, ALPHANUMERIC, lower=True)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]


def test_punctuation_can_be_tokenized_separately():
    assert to_word_lists(
        Words(pa.array(["Buy$$$ now, ok"]), WORDS_AND_PUNCTUATION)
    ) == [["Buy", "$$$", "now", ",", "ok"]]


def test_word_hashes_match_only_for_equal_words():
    prefixes = ["a" * length for length in range(70)]
    distinct_words = [
        f"{prefix}{suffix}"
        for prefix in prefixes
        for suffix in ("b", "c", "b\0", "b" + "d" * 9)
    ]
    hashes = Words(pa.array([" ".join(distinct_words)] * 2)).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(distinct_words)
    assert (hashes[0] == hashes[1]).all()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("abc"), max_size=40), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(words, window_size):
    hashes = window_hashes(
        Words(pa.array([" ".join(words)])).hashes(), window_size
    ).tolist()
    windows = [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_spans_use_code_point_offsets_and_stop_at_document_boundaries():
    words = Words(pa.array(["\xe9\U0001f600 b  c", "d e", "f"]))
    spans, remaining_texts = words.cut(
        np.array([False, True, True, True, False, False])
    )
    assert [
        [tuple(span.values()) for span in doc_spans] for doc_spans in spans.to_pylist()
    ] == [
        [(3, 7, 1, 2)],
        [(0, 1, 0, 1)],
        [],
    ]
    assert remaining_texts == ["\xe9\U0001f600 ", " e", None]


def test_chunks_cover_all_rows_in_order():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS * 2])
    text_chunks = [texts[chunk] for chunk in chunks(texts, 16)]
    assert len(text_chunks) > 2
    assert pa.concat_arrays(text_chunks) == texts
    assert list(chunks(texts[:0])) == []
