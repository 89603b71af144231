"""Test token pieces against the reference tokenizer, and packing round trips and efficiency."""

import math
import struct
import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from logweir.llm.packing import assemble_sequences, best_fit_decreasing, pack_sequences
from logweir.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_records, rows, values


def create_lengths_df(spark, sizes, n_partitions):
    return spark.createDataFrame(enumerate(sizes), "id long, length long").repartition(
        n_partitions
    )


def count_valid_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequences = group_records(packed_rows, lambda row: row["sequence_id"])
    for sequence_rows in sequences.values():
        total_length = 0
        for offset, length in sorted(
            (row["offset"], row["length"] or 0) for row in sequence_rows
        ):
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("vocabulary", "wordwise"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_full_text_tokenization(spark, vocabulary, wordwise):
    rng = Random(3)
    edge_case_chars = "a'sS\u03a3 \t\n\xa0\x85\x1c\u0301\u0130\u1100\u11611."
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 3_000,
        "it 's <|endoftext|>done",
        "a " * 15,
        "a " * 16,
    ]
    texts += ["".join(rng.choices(edge_case_chars, k=40)) for _ in range(200)]
    corpus = [
        *enumerate(texts),
        (3, texts[3]),
        (None, " ".join(generate_words(rng, 5_000))),
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    expected = []
    for doc_id, text in corpus:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 16):
            ids = token_ids[start : start + 16]
            checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
            position = dict(doc_id=doc_id, piece=start // 16, start=start)
            expected.append(
                position | dict(length=len(ids), ids_crc32=checksum, ids=ids)
            )
    df = with_conflicting_columns(make_documents(spark, corpus), "piece", "length")
    pieces_df = tokenize_into_pieces(
        df, get_tokenizer_path(vocabulary), 16, wordwise=wordwise
    )
    assert_same_rows(pieces_df, expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in bin_loads if load + size <= 20]
        bin_loads.append(
            size
            + (bin_loads.pop(bin_loads.index(max(candidates))) if candidates else 0)
        )
    bins, _ = best_fit_decreasing(np.array(sizes, int), 20)
    assert sorted(np.bincount(bins, sizes)[np.unique(bins)]) == sorted(bin_loads)


def test_merges_residual_bins_across_partitions_over_multiple_levels(spark):
    sizes = Random(1).choices(range(1, 6), k=240)
    packed_rows = rows(
        pack_sequences(
            create_lengths_df(spark, sizes, 24), 400, group_items=12, fan_in=2
        )
    )
    assert values(packed_rows, "id") == list(range(240))
    assert count_valid_sequences(packed_rows, 400) <= math.ceil(sum(sizes) / 400) + 1


def test_sequence_count_is_near_lower_bound_for_mixed_lengths(spark):
    rng = Random(2)
    sizes = [min(2048, math.ceil(rng.lognormvariate(6.3, 0.9))) for _ in range(8_000)]
    packed_rows = rows(pack_sequences(create_lengths_df(spark, sizes, 4)))
    assert count_valid_sequences(packed_rows, 2048) <= 1.005 * sum(sizes) / 2048


def test_tree_merge_terminates_when_no_bin_can_be_filled(spark):
    packed_rows = rows(
        pack_sequences(
            create_lengths_df(spark, [6] * 200, 3), 10, group_items=16, fan_in=4
        )
    )
    assert count_valid_sequences(packed_rows, 10) == 200


def test_handles_null_lengths_duplicate_rows_and_extra_columns(spark):
    df = spark.createDataFrame([(None,), (0,), (5,), (5,)], "length long")
    packed_rows = rows(
        pack_sequences(with_conflicting_columns(df, "offset", "bin", "residual"), 10)
    )
    assert count_valid_sequences(packed_rows, 10) == 1
    assert values(packed_rows, "bin", "item") == [("extra", "extra")] * 4
    assert rows(pack_sequences(df.limit(0))) == []
    with pytest.raises(PythonException, match="outside 0 to 4"):
        pack_sequences(df, 4)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(4)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [" ".join(generate_words(rng, rng.randint(1, 12))) for _ in range(30)]
    pieces_df = tokenize_into_pieces(
        make_documents(spark, enumerate(texts)), tokenizer_path, 64, end_id=50_256
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded_texts = {}
    for sequence in rows(assemble_sequences(pack_sequences(pieces_df, 64))):
        parts = np.split(sequence["ids"], sequence["offsets"][1:])
        decoded_texts |= dict(
            zip(
                sequence["doc_ids"], tokenizer.decode_batch([ids[:-1] for ids in parts])
            )
        )
    assert decoded_texts == dict(enumerate(texts))
