"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
with one bit per language in each row, so the bitwise AND of an n-gram's rows is a bitmask of the
languages that contain it. A text's hits are counted per language, and each count is corrected for
the false positive rate estimated from that filter's fill ratio.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from logweir.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from logweir.llm.frames import annotate, chunks, releasing, sanitize_text
from logweir.sources.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_PROBES = 2
_COUNTING_CHUNK_BYTES = 2**21
_SCORING_CHUNK_BYTES = 2**16
# A block's working arrays use about 100 bytes per character.
_BLOCK_CHARS = 2**19


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where `languages[i]` uses bit `i % 8` of `table[i // 8, row]`."""

    languages: tuple[str, ...]
    table: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each language filter's false positive rate from its fill ratio."""
        fill_ratios = [
            (self.table[i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _PROBES


def fit_language_filters(
    labelled_df: DataFrame,
    examples_per_language: int = 10_000,
    row_bits: int = 21,
    min_relative_frequency: float = 0.2,
) -> LanguageFilters:
    """Fit Bloom filters of `2 ** row_bits` bits each on rows with non-null `text` and `lang`.

    Examples are deduplicated. Languages with more than `examples_per_language` texts are
    downsampled by hash to about that many. An n-gram is added to a language's filter only if its
    frequency there is at least `min_relative_frequency` times its highest frequency in any
    language, so quotations and mislabelled texts do not put every n-gram into every filter.
    Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    examples_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    text_counts_df = examples_df.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    language_counts = text_counts_df.orderBy(desc("texts"), "lang").take(
        MAX_LANGUAGES + 1
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The rows have more than {MAX_LANGUAGES} languages.")
    languages = [row.lang for row in language_counts]
    table = np.zeros((-(-len(language_counts) // 8), 2**row_bits), np.uint8)
    if not language_counts:
        return LanguageFilters((), table)

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_bucket = pmod(
        xxhash64("text"), lit([row.texts for row in language_counts])[language_id]
    )
    sample_df = examples_df.filter(sample_bucket < examples_per_language).distinct()
    ngram_counts_df = checkpoint(
        sample_df.select(sanitize_text().alias("text"), language_id.alias("language"))
        .mapInArrow(_count_ngrams, "language int, gram long, uses long")
        .groupBy("language", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    totals_df = ngram_counts_df.groupBy("language").agg(F.sum("uses").alias("total"))
    frequency = col("uses") / col("total")
    probe_rows = [
        pmod(shiftright("gram", 32 * probe), 2**row_bits) for probe in range(_PROBES)
    ]
    # Collects at most one row per byte of the table, regardless of the number of n-grams.
    bitmasks = (
        ngram_counts_df.join(broadcast(totals_df), "language")
        .withColumn(
            "relative", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        .filter(col("relative") >= min_relative_frequency)
        .select("language", explode(array(*probe_rows).cast("array<int>")).alias("row"))
        .groupBy(expr("tinyint(language div 8) AS plane"), "row")
        .agg(expr("smallint(bit_or(shiftleft(1, language % 8))) AS mask"))
        .toArrow()
    )
    table[bitmasks["plane"].to_numpy(), bitmasks["row"].to_numpy()] = bitmasks[
        "mask"
    ].to_numpy()
    return LanguageFilters(tuple(languages), table)


def identify_language(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and its `score`, the n-gram hit rate corrected for false positives.

    Only the text column is used. Ties are broken by most training texts, then by language name.
    The result is `und` with score 0 if the text is null or has no letters, or if `filters` has no
    languages. Long texts are processed in blocks without truncation.
    """
    broadcast_table = documents_df.sparkSession.sparkContext.broadcast(filters.table)
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = np.minimum(filters.false_positive_rates(), 1 - 1e-9)

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        hits, ngram_counts = _count_filter_hits(texts, broadcast_table.value)
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None]
        corrected_rates = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        # `und` is the last column, so argmax never picks it in a tie.
        scores = np.column_stack([corrected_rates, np.zeros(len(texts))])
        best_indices = np.where(ngram_counts > 0, scores.argmax(axis=1), -1)
        return {"lang_pred": labels[best_indices], "score": scores.max(axis=1)}

    schema = "lang_pred string, score double"
    return annotate(documents_df, predict, schema, chunk_bytes=_SCORING_CHUNK_BYTES)


def _count_filter_hits(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    hits = np.zeros((len(texts), len(table), 8))
    ngram_counts = np.zeros(len(texts))
    for text_indices, hashes in _iter_ngram_hashes(texts):
        probe_rows = [
            hashes >> 32 * probe & table.shape[1] - 1 for probe in range(_PROBES)
        ]
        ngram_counts += np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
        for plane_index, plane in enumerate(table):
            masks = np.bitwise_and.reduce([plane[row] for row in probe_rows])
            mask_counts = np.bincount(
                text_indices * 256 + masks, minlength=len(texts) * 256
            )
            hits[:, plane_index] += mask_counts.reshape(-1, 256) @ byte_to_bits
    return hits.reshape(len(texts), -1), ngram_counts


@releasing
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = batch["text"].filter(languages == language)
            for chunk in chunks(texts, _COUNTING_CHUNK_BYTES):
                for _, hashes in _iter_ngram_hashes(texts[chunk]):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    language_ids = np.full(len(ngrams), language)
                    yield pa.record_batch(
                        {"language": language_ids, "gram": ngrams, "uses": counts}
                    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) for each block and n-gram length."""
    text_indices = np.zeros(0, np.int64)
    symbols = np.zeros(0, np.uint64)
    for block_text_indices, block_symbols in _iter_symbol_blocks(texts):
        # Prepend the tail of the previous block to capture n-grams that span the boundary.
        text_indices = np.concatenate(
            [text_indices[1 - _MAX_NGRAM_LENGTH :], block_text_indices]
        )
        symbols = np.concatenate([symbols[1 - _MAX_NGRAM_LENGTH :], block_symbols])
        overlap = len(symbols) - len(block_symbols)
        hashes = np.zeros(len(symbols) + 1, np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = mix64(hashes[:-1] + symbols[length - 1 :] + GOLDEN_RATIO_64)
            start_text_indices = text_indices[: len(hashes)]
            is_valid = (
                symbols > 0
                if length == 1
                else start_text_indices == text_indices[length - 1 :]
            )
            is_valid[: max(overlap - length + 1, 0)] = False
            yield start_text_indices[is_valid], hashes[is_valid].view(np.int64)


def _iter_symbol_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (text indices, lowercase code points), with a single 0 at word boundaries.

    Words consist of letters and combining marks. Texts without letters yield no symbols.
    """
    padded_texts = [
        (
            f"\n{unicodedata.normalize('NFC', text)} "
            if any(map(str.isalpha, text))
            else ""
        )
        for text in texts.to_pylist()
    ]
    joined_text = "".join(padded_texts)
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    prev_symbol = 0
    for start in range(0, len(joined_text), _BLOCK_CHARS):
        symbols = _to_lowercase_code_points(joined_text[start : start + _BLOCK_CHARS])
        local_offsets = offsets - start
        text_indices = np.repeat(
            np.arange(len(padded_texts)),
            np.diff(np.clip(local_offsets, 0, len(symbols))),
        )
        keep_mask = (symbols | np.insert(symbols[:-1], 0, prev_symbol)) > 0
        keep_mask[
            local_offsets[(local_offsets >= 0) & (local_offsets < len(symbols))]
        ] = True
        prev_symbol = symbols[-1]
        yield text_indices[keep_mask], symbols[keep_mask]


def _to_lowercase_code_points(text: str) -> np.ndarray:
    """Map letters and combining marks to lowercase code points, and other characters to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint64)
    for character in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(character)[0] in "LM":
            lowercase_lookup[ord(character)] = ord(character.lower()[0])
    return lowercase_lookup[code_points]
