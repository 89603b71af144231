"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

A tree is a sorted list with one MinHash label per set, and a bucket is a run of labels with a
common prefix. Buckets start at a prefix length that similar sets share in at least one tree with
high probability. Oversized buckets are split on longer prefixes until they are small enough. Each
set is therefore paired with only a few neighbours, those with the longest common prefix, even in
dense data. Range partitioning spreads even identical labels across tasks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, lit, sequence, substring

from logweir.llm.frames import releasing
from logweir.llm.minhash import LABEL_BYTES, LABEL_DIGITS

MAX_TREES = 256

_BATCHES_PER_CHUNK = 25


def starting_depth(threshold_pct: int, num_trees: int, max_miss_rate: float) -> int:
    """Return the longest prefix length that meets `max_miss_rate` at the similarity threshold."""
    depths = range(LABEL_DIGITS, 0, -1)
    valid_depths = [
        depth
        for depth in depths
        if (1 - (threshold_pct / 100) ** depth) ** num_trees <= max_miss_rate
    ]
    if not valid_depths or num_trees > MAX_TREES or not 0 < threshold_pct <= 100:
        raise ValueError(
            f"{num_trees} trees cannot find a similarity of {threshold_pct}% that surely."
        )
    return valid_depths[0]


def find_candidate_pairs(
    signatures_df: DataFrame,
    threshold_pct: int,
    num_trees: int,
    min_depth: int,
    max_bucket_size: int,
) -> DataFrame:
    """Find candidate pairs of sets (`node`, `size`, `signature`) whose sizes allow `threshold_pct`.

    Each row has a `node`, a lower `other` ID, and their common prefix length summed over trees
    (`digits`). `required` is true if they share a bucket that is not oversized. A null `other`
    marks a node in a potentially oversized bucket, where its candidates may miss some matches.
    """

    @releasing
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield from _iter_neighbour_pairs(
                pa.concat_batches(chunk), threshold_pct, min_depth, max_bucket_size
            )

    label_starts = sequence(lit(1), lit(num_trees * LABEL_BYTES), lit(LABEL_BYTES))
    return (
        signatures_df.select(
            "node", "size", "signature", explode(label_starts).alias("start")
        )
        .select(
            substring("signature", "start", LABEL_BYTES).alias("label"), "node", "size"
        )
        .repartitionByRange("label", "node")
        .sortWithinPartitions("label", "node")
        .mapInArrow(
            scan_partition, "node long, other long, digits long, required boolean"
        )
        .groupBy("node", "other")
        .agg(F.sum("digits").alias("digits"), bool_or("required").alias("required"))
    )


def _iter_neighbour_pairs(
    chunk: pa.RecordBatch, threshold_pct: int, min_depth: int, max_bucket_size: int
) -> Iterator[pa.RecordBatch]:
    nodes = chunk["node"].to_numpy()
    sizes = chunk["size"].to_numpy()
    label_buffer = chunk["label"].cast(pa.binary(LABEL_BYTES)).buffers()[1]
    labels = np.frombuffer(label_buffer, np.uint8, len(chunk) * LABEL_BYTES).reshape(
        -1, LABEL_BYTES
    )
    # Longest common prefix (LCP) length of adjacent labels; -1 at tree boundaries.
    lcp = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1

    def assign_buckets(prefix_length: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(lcp < prefix_length)])

    depths = np.full(len(chunk), min_depth)
    for prefix_length in range(min_depth, LABEL_DIGITS):
        bucket_ids = assign_buckets(prefix_length)
        depths[np.bincount(bucket_ids)[bucket_ids] > max_bucket_size] = (
            prefix_length + 1
        )
    # The first and last buckets may continue in another chunk, so treat them as oversized.
    initial_buckets = assign_buckets(min_depth)
    is_oversized = (
        (depths > min_depth)
        | (initial_buckets == 0)
        | (initial_buckets == initial_buckets[-1])
    )

    def build_batch(
        node: np.ndarray, other, digits: np.ndarray, required: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            dict(node=node, other=other, digits=digits, required=required)
        )

    null_ids = pa.nulls(is_oversized.sum(), pa.int64())
    yield build_batch(
        nodes[is_oversized],
        null_ids,
        depths[is_oversized],
        np.zeros(len(null_ids), bool),
    )

    indices, digits = np.arange(len(chunk)), np.full(len(chunk), LABEL_DIGITS)
    padded_lcp = np.append(lcp, -1)
    for distance in range(1, max_bucket_size):
        digits = np.minimum(digits, padded_lcp[indices + distance - 1])
        is_candidate = (digits >= depths[indices]) & (
            ~is_oversized[indices] | (distance == 1)
        )
        indices, digits = indices[is_candidate], digits[is_candidate]
        pair_indices = np.stack([indices, indices + distance])
        size_mask = 100 * sizes[pair_indices].min(axis=0) >= threshold_pct * sizes[
            pair_indices
        ].max(axis=0)
        pairs = nodes[pair_indices[:, size_mask]]
        yield build_batch(
            pairs.max(axis=0),
            pairs.min(axis=0),
            digits[size_mask],
            ~is_oversized[indices[size_mask]],
        )
