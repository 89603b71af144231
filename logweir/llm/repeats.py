"""Corpus-wide passage deduplication by iterative seed doubling.

Every window starts as a candidate, represented by a short n-gram inside it (its seed). Seeds are
counted across the corpus. Only repeated seeds are doubled in length and counted again, until they
cover the full window. A level with no candidates is a no-op.

A window's seed is its minimizer, the n-gram with the smallest hash, so identical windows have
identical seeds and no duplicate is missed. Adjacent windows usually share a seed, so the first
level shuffles about one row per fourteen words. Each level reports the *unique* seeds, which needs
only a count with map-side combining. This avoids hot keys even if a passage appears in a third of
all documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    struct,
    xxhash64,
)

from logweir.llm.arrays import range_coverage_mask, mix64, run_start_mask, window_hashes
from logweir.llm.frames import annotate, chunks, columns_except, sanitize_text
from logweir.llm.words import SPANS_TYPE, Words

_RESULT_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "spans": SPANS_TYPE,
    "kept_text": "string",
}

# A range of window start positions in a document is packed as `first << _RANGE_BITS | count`.
_RANGE_BITS = 32


def remove_repeats(
    documents: DataFrame, window: int = 35, seed_length: int = 9
) -> DataFrame:
    """Remove duplicate passages, adding `n_words`, `n_removed`, removed `spans` and `kept_text`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a `window`-word sequence that occurs elsewhere in the input, including in the same
    document. All occurrences are removed, so duplicate rows retain no copy. Null texts have no
    words and stay null; IDs may be null or duplicated. `seed_length` is the initial seed length
    and affects only performance.

    Full windows are compared by 128-bit hashes. Rows are keyed by a 64-bit hash of ID and text; a
    key collision can miss a duplicate but cannot cause a false removal.
    """
    if min(window, seed_length) < 1:
        raise ValueError("Windows and seeds have at least one word.")
    seed_lengths = [min(seed_length, window)]
    while seed_lengths[-1] < window:
        seed_lengths.append(min(2 * seed_lengths[-1], window))

    # Every level joins this same plan, so Spark shuffles the texts once and reuses the exchange.
    keyed = documents.select(
        "text",
        xxhash64("doc_id", "text").alias("key"),
        struct(*columns_except(documents, ["text", *_RESULT_COLUMNS])).alias("row"),
    )
    state = keyed.withColumn("dropped", lit(None).cast("array<long>"))
    dropped = None
    for level in range(len(seed_lengths)):
        unique_ranges = _find_unique_seed_ranges(
            state, seed_lengths[: level + 1], window
        )
        dropped = (
            unique_ranges if dropped is None else dropped.unionByName(unique_ranges)
        )
        ranges = dropped.groupBy("key").agg(
            flatten(collect_list("dropped")).alias("dropped")
        )
        state = keyed.join(ranges, "key", "left")

    def remove_duplicate_spans(texts: pa.Array, dropped_ranges: pa.ListArray) -> dict:
        words = Words(texts)
        starts = _get_candidate_starts(words, dropped_ranges, window)
        is_duplicate = range_coverage_mask(starts, starts + window, len(words))
        spans, kept_texts = words.cut(is_duplicate)
        counts = {
            "n_words": words.counts,
            "n_removed": words.count_marked(is_duplicate),
        }
        return counts | {"spans": spans, "kept_text": kept_texts}

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
    )
    result = annotate(state, remove_duplicate_spans, schema, col("dropped"))
    result = result.withColumn("kept_text", coalesce("kept_text", "text"))
    unpacked = result.select("row.*", "text", *_RESULT_COLUMNS)
    return unpacked.select(
        *columns_except(documents, _RESULT_COLUMNS), *_RESULT_COLUMNS
    )


def _find_unique_seed_ranges(
    state: DataFrame, seed_lengths: list[int], window: int
) -> DataFrame:
    """Return, per `key`, the candidate ranges that are `dropped` because their seed is unique."""

    def count_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield _count_seeds(batch[chunk], seed_lengths, window)

    def max_column(name: str) -> Column:
        return F.max(name).alias(name)

    return (
        state.withColumn("text", sanitize_text())
        .mapInArrow(
            count_partition_seeds,
            "hash long, check long, uses long, key long, starts long",
        )
        .groupBy("hash", "check")
        .agg(F.sum("uses").alias("uses"), max_column("key"), max_column("starts"))
        .filter("uses = 1")
        .select("key", "starts")
        .repartition("key")
        .groupBy("key")
        .agg(collect_list("starts").alias("dropped"))
    )


def _count_seeds(
    batch: pa.RecordBatch, seed_lengths: list[int], window: int
) -> pa.RecordBatch:
    """Return the count and one range of window starts per distinct seed of the current length."""
    words = Words(batch["text"])
    hashes = words.hashes()
    starts = _get_candidate_starts(words, batch["dropped"], window)
    seed_starts = _sliding_argmin(
        window_hashes(hashes, seed_lengths[0]), window - seed_lengths[0] + 1
    )[starts]
    for prev_length, next_length in zip(seed_lengths, seed_lengths[1:]):
        # Extend the seed to the right if it still fits in its window, otherwise to the left.
        left_starts = np.maximum(seed_starts + prev_length - next_length, starts)
        seed_starts = np.where(
            seed_starts + next_length <= starts + window, seed_starts, left_starts
        )

    # Consecutive windows that share a seed count as a single occurrence.
    runs = np.flatnonzero(run_start_mask(seed_starts, starts - np.arange(len(starts))))
    seed_starts = seed_starts[runs]
    range_starts = starts[runs]
    range_lengths = np.diff(runs, append=len(starts))

    seed_hashes = window_hashes(hashes, seed_lengths[-1])[seed_starts]
    check_hashes = np.zeros_like(seed_starts)
    if seed_lengths[-1] == window:
        check_hashes = window_hashes(mix64(~hashes), window)[seed_starts].view(np.int64)
    order = np.argsort(seed_hashes)
    group_starts = np.flatnonzero(
        run_start_mask(seed_hashes[order], check_hashes[order])
    )
    distinct_indices = order[group_starts]
    range_starts = range_starts[distinct_indices]
    range_lengths = range_lengths[distinct_indices]
    doc_indices = np.searchsorted(words.bounds, range_starts, "right") - 1
    seed_counts = {
        "hash": seed_hashes[distinct_indices].view(np.int64),
        "check": check_hashes[distinct_indices],
        "uses": np.diff(group_starts, append=len(order)),
        "key": batch["key"].to_numpy()[doc_indices],
        "starts": range_starts - words.bounds[doc_indices] << _RANGE_BITS
        | range_lengths,
    }
    # Restore text order so that each document's rows compress well in the shuffle.
    return pa.record_batch(seed_counts).take(np.argsort(distinct_indices))


def _get_candidate_starts(
    words: Words, dropped_ranges: pa.ListArray, window: int
) -> np.ndarray:
    """Return the start positions of the windows that have not been dropped at any level."""
    packed_ranges = dropped_ranges.flatten().to_numpy()
    doc_offsets = np.repeat(
        words.bounds[:-1], dropped_ranges.value_lengths().fill_null(0)
    )
    range_starts = doc_offsets + (packed_ranges >> _RANGE_BITS)
    is_dropped = range_coverage_mask(
        range_starts, range_starts + (packed_ranges & 2**_RANGE_BITS - 1), len(words)
    )
    starts = words.window_starts(window)
    return starts[~is_dropped[starts]]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)
