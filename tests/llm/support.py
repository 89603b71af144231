"""Helpers for small synthetic corpora, and edge-case texts that every operator must handle."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "12345 !!!",
    "a\0b \0",
    "Caf\xe9 cafe\u0301 \U0001f600 \u4e2d\u6587\xa0\u2028 \u0130\u212a",
    "x" * 100_000,
]


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    ids, texts = list(zip(*rows)) or ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that collide with internal column names or need quoting."""
    conflicting_names = (
        "row",
        "key",
        "rank",
        "position",
        "item",
        "size",
        "_tie",
        "odd.`name`",
    )
    return df.select(
        "*", *[lit("extra").alias(name) for name in (*conflicting_names, *names)]
    )


def generate_words(
    rng: Random, count: int, syllables: str = "ba ke lo mi nu ra se ti"
) -> list[str]:
    """Generate random words of one to four syllables."""
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()
