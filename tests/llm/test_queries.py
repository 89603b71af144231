"""Test the built-in corpus queries' output schemas, and their digests against brute force."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from logweir.llm import queries
from logweir.llm.tokens import get_tokenizer_path
from tests.llm import test_decontamination, test_near_duplicates, test_repeats
from tests.llm.support import make_documents
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_secret_scan import find_plain_spans
from tests.support import assert_same_rows, rows, values


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in rows(table)]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def format_column_types(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


@pytest.fixture
def corpus(corpus_tables) -> list[tuple]:
    return read_table_rows(corpus_tables, "documents", "doc_id", "text")


def test_quality_sample_agrees_with_labels(spark, corpus_tables, corpus):
    selected = dict(
        values(queries.quality_sample(spark, corpus_tables), "doc_id", "selected")
    )
    labels = read_table_rows(corpus_tables, "labels", "doc_id", "quality")
    assert len(selected) == len(corpus)
    assert sum(selected[doc_id] == quality for doc_id, quality in labels) > 0.9 * len(
        labels
    )


def test_benchmark_overlap(spark, corpus_tables, corpus):
    items = read_table_rows(corpus_tables, "benchmark", "item_id", "text")
    expected = []
    for row in corpus:
        reference = test_decontamination.decontaminate_brute_force(*row, items, 10)
        ids = reference["item_ids"]
        expected.append(
            {name: reference[name] for name in ("doc_id", "n_words", "n_hit")}
            | dict(
                n_items=len(ids),
                items_sha256=sha256_hex(",".join(ids)),
                contaminated=bool(ids),
            )
        )
    result = queries.benchmark_overlap(spark, corpus_tables)
    assert format_column_types(result) == "bigint bigint bigint bigint string boolean"
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(result, expected)


def test_balanced_shards(spark, corpus_tables, corpus):
    result = queries.balanced_shards(spark, corpus_tables)
    assert format_column_types(result) == "bigint bigint bigint string int bigint int"
    sharded_rows = rows(result)
    contents = sorted((doc_id, (text or "").encode()) for doc_id, text in corpus)
    assert values(sharded_rows, "doc_id", "size", "text_crc32") == [
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    ]
    rows_per_shard = Counter(row["shard"] for row in sharded_rows)
    assert sorted(rows_per_shard) == list(range(24))
    assert max(rows_per_shard.values()) - min(rows_per_shard.values()) <= 1


def test_packed_sequences(spark, corpus_tables, corpus):
    result = queries.packed_sequences(spark, corpus_tables)
    assert (
        format_column_types(result) == "bigint int bigint bigint bigint bigint bigint"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in corpus], add_special_tokens=False
    )
    packed_rows = rows(result)
    n_tokens = sum(len(encoding) + 1 for encoding in encodings)
    assert sum(values(packed_rows, "length")) == n_tokens
    assert count_valid_sequences(packed_rows, 2048) <= n_tokens // 2048 + 2


def test_near_duplicate_groups(spark, corpus_tables, corpus):
    result = queries.near_duplicate_groups(spark, corpus_tables)
    assert format_column_types(result) == "bigint bigint bigint boolean"
    assert_same_rows(result, test_near_duplicates.deduplicate_brute_force(corpus, 85))


def test_repeated_passages(spark, corpus_tables, corpus):
    expected = test_repeats.find_repeats_brute_force(corpus, 35)
    for row in expected:
        row["kept_sha256"] = sha256_hex(" ".join(row.pop("kept")))
    result = queries.repeated_passages(spark, corpus_tables)
    assert format_column_types(result) == "bigint bigint bigint string"
    assert_same_rows(result, expected)


def test_secret_findings(spark, corpus_tables, corpus):
    expected = []
    for doc_id, text in corpus:
        spans = find_plain_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": serialized.count(kind) for kind in ("assign", "access", "hex")
        }
        expected.append(
            dict(
                doc_id=doc_id,
                **counts,
                base_sha256=sha256_hex(serialized),
                spans=serialized,
            )
        )
    result = queries.secret_findings(spark, corpus_tables)
    assert format_column_types(result) == "bigint bigint bigint bigint string string"
    assert_same_rows(result, expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    spans_by_text = {
        "\U0001f600 Password = 'bakelomi'": "assign:2:22",
        f'"api_key": "{"ab" * 12}"': "assign:1:36,hex:12:36",
        f"token=AKIA{'Q' * 16}": "assign:0:26,access:6:26",
        "password=short": "",
    }
    make_documents(spark, enumerate(spans_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.secret_findings(spark, str(tmp_path))
    assert values(result, "doc_id", "spans", "base_sha256") == [
        (doc_id, serialized, sha256_hex(serialized))
        for doc_id, serialized in enumerate(spans_by_text.values())
    ]


def test_predicts_language_of_held_out_documents(spark, corpus_tables):
    result = queries.predicted_languages(spark, corpus_tables)
    assert format_column_types(result) == "bigint boolean string double"
    predictions = rows(result)
    labels = dict(read_table_rows(corpus_tables, "documents", "doc_id", "lang"))
    assert values(predictions, "doc_id", "held_out") == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    eval_rows = [
        row for row in predictions if row["held_out"] and labels[row["doc_id"]]
    ]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows
    ) > 0.97 * len(eval_rows)
