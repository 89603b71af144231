"""Detect and remove benchmark passages from training data, using one FM-index per shard.

Each task splits its documents into shards, indexes the words of one shard at a time, and searches
the index for the benchmark's word windows (n-grams). The corpus is never shuffled. Words are
compared as strings, so the result is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    octet_length,
    pmod,
    xxhash64,
)

from logweir.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    range_coverage_mask,
    concat_ranges,
)
from logweir.llm.fm_index import FmIndex
from logweir.llm.frames import annotate, sanitize_text
from logweir.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from logweir.sources.workspace import checkpoint

_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, kept_text string"

# Symbol 0 terminates the indexed text and 1 terminates each document. Word symbols start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted `item_ids`, the merged `spans`, and `kept_text`.

    A word is a run of ASCII letters, digits and non-ASCII characters. Matching ignores case for A-Z
    only. Each benchmark item (`item_id`, `text`) is split into sliding windows of `window` words,
    and a shorter item forms a single window. Every document word covered by a matching window is a
    hit, and `kept_text` is the text with the spans of hits removed.

    Null texts have no words and stay null. Items with the same ID are reported once, and items with
    a null ID are matched but not listed. Duplicate documents get the same result.

    The benchmark's size is computed eagerly, and it is broadcast in blocks of about `block_bytes`.
    Each additional block costs another pass over the corpus, which is checkpointed between passes.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1

    empty_matches = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(SPANS_TYPE),
    }
    result = documents.withColumns(empty_matches)
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        result = _match_benchmark_block(
            checkpoint(result) if block_id else result, block, window, shard_bytes
        )
    return result.withColumn("kept_text", coalesce("kept_text", "text"))


def _match_benchmark_block(
    documents: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    """Merge the matches for one benchmark block into the existing `item_ids` and `spans`."""
    windows_bc = documents.sparkSession.sparkContext.broadcast(
        _build_item_windows(items, window)
    )

    def search_shard(
        texts: pa.Array, item_ids: pa.ListArray, spans: pa.ListArray
    ) -> dict:
        words = Words(texts, ALPHANUMERIC, lower=True)
        hit_mask, new_ids = _find_shard_matches(words, **windows_bc.value)
        previous_spans = spans.flatten()
        span_starts = np.repeat(words.bounds[:-1], spans.value_lengths())
        span_starts += previous_spans.field("first_word").to_numpy()
        hit_mask |= range_coverage_mask(
            span_starts,
            span_starts + previous_spans.field("n_words").to_numpy(),
            len(words),
        )
        merged_spans, kept_text = words.cut(hit_mask)
        id_list_pairs = zip(item_ids.to_pylist(), new_ids.to_pylist())
        return {
            "n_words": words.counts,
            "n_hit": words.count_marked(hit_mask),
            "item_ids": [sorted({*old, *new} - {None}) for old, new in id_list_pairs],
            "spans": merged_spans,
            "kept_text": kept_text,
        }

    previous_matches = col("item_ids"), col("spans")
    return annotate(
        documents,
        search_shard,
        _RESULT_SCHEMA,
        *previous_matches,
        chunk_bytes=shard_bytes,
    )


def _build_item_windows(items: pa.Table, window: int) -> dict:
    """Dictionary-encode the items' words and compute each window's start, length and item index."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
    codes, vocabulary = words.encoded()
    lengths = np.minimum(words.counts, window)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return {
        "vocabulary": vocabulary,
        "codes": codes,
        "starts": concat_ranges(words.bounds[:-1], window_counts).astype(np.int32),
        "lengths": np.repeat(lengths.astype(np.int32), window_counts),
        "items": np.repeat(np.arange(len(items), dtype=np.int32), window_counts),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_shard_matches(
    shard: Words,
    vocabulary: pa.Array,
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    items: np.ndarray,
    item_ids: pa.Array,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the shard's matched words and the matching item IDs for each document."""
    shard_codes, shard_vocabulary = shard.encoded()
    index = FmIndex(
        np.insert(shard_codes + _FIRST_WORD, shard.bounds[1:], _DOCUMENT_END)
    )
    symbols = (
        pc.add(pc.index_in(vocabulary, shard_vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(symbols[codes], starts, lengths)

    # Deduplicate identical windows across items so that each phrase is located only once.
    matched_windows = np.flatnonzero(counts)
    phrases, window_to_phrase, windows_per_phrase = np.unique(
        np.column_stack(
            [rows[matched_windows], counts[matched_windows], lengths[matched_windows]]
        ),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    rows, counts, lengths = phrases.T
    phrase_indices = np.repeat(np.arange(len(phrases)), counts)
    positions = index.locate(concat_ranges(rows, counts))
    doc_indices = (
        np.searchsorted(lengths_to_offsets(shard.counts + 1), positions, "right") - 1
    )
    match_starts = positions - doc_indices
    hit_mask = range_coverage_mask(
        match_starts, match_starts + lengths[phrase_indices], len(shard)
    )

    items_by_phrase = items[matched_windows][np.argsort(window_to_phrase)]
    phrase_offsets = lengths_to_offsets(windows_per_phrase)
    matches_per_doc = np.bincount(doc_indices, minlength=len(shard.counts))
    phrases_by_doc = phrase_indices[np.argsort(doc_indices)]
    doc_offsets = lengths_to_offsets(matches_per_doc)
    items_by_doc = [items[:0]] * len(shard.counts)
    for doc_index in np.flatnonzero(matches_per_doc):
        doc_phrases = np.unique(
            phrases_by_doc[doc_offsets[doc_index] : doc_offsets[doc_index + 1]]
        )
        items_by_doc[doc_index] = np.unique(
            items_by_phrase[
                concat_ranges(
                    phrase_offsets[doc_phrases], windows_per_phrase[doc_phrases]
                )
            ]
        )
    return hit_mask, to_list_array(
        item_ids.take(np.concatenate(items_by_doc)),
        [len(doc_items) for doc_items in items_by_doc],
    )
