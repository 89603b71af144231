"""Word shingle sets and the MinHash signatures used to index them in an LSH forest."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from logweir.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    mix64,
    run_start_mask,
    concat_ranges,
    window_hashes,
)
from logweir.llm.frames import annotate
from logweir.llm.words import Words

# A label is a one-byte tree index followed by one byte for each of LABEL_DIGITS MinHash values.
LABEL_DIGITS = 15
LABEL_BYTES = 1 + LABEL_DIGITS


def with_shingles(documents_df: DataFrame, shingle_words: int) -> DataFrame:
    """Add `shingles`: the distinct 64-bit hashes of each text's `shingle_words`-word n-grams."""

    def compute_shingles(texts: pa.Array) -> dict:
        shingles, sizes = _build_shingle_sets(texts, shingle_words)
        return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

    return annotate(documents_df, compute_shingles, "shingles array<long>")


def with_signature(
    documents_df: DataFrame, shingle_words: int, num_trees: int
) -> DataFrame:
    """Add each shingle set's `size`, 128-bit `digest` and `signature` (one label per tree)."""
    seeds = mix64(
        np.arange(1, num_trees * LABEL_DIGITS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    multipliers = seeds.astype(np.uint32) | 1

    def compute_signatures(texts: pa.Array) -> dict:
        shingles, sizes = _build_shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets(sizes)
        hashes = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        # Shingles are already hashed, so an odd multiplier is a sufficient permutation.
        min_hashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        labels = np.zeros((len(texts), num_trees, LABEL_BYTES), np.uint8)
        labels[:, :, 0] = np.arange(num_trees)
        # Multiply before taking the top byte so that it depends on every bit of the MinHash value.
        digits = min_hashes.T * multipliers >> 24
        labels[sizes > 0, :, 1:] = digits.reshape(len(starts), num_trees, LABEL_DIGITS)
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "signature": [row.tobytes() for row in labels],
        }

    return annotate(
        documents_df, compute_signatures, "size long, digest binary, signature binary"
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sorted sets and their sizes, padding short texts to one shingle."""
    words = Words(texts, lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    shingles = window_hashes(hashes, shingle_words)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]
    for start, end in pairwise(lengths_to_offsets(counts)):
        shingles[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), counts)
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )
