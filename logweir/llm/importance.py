"""Importance resampling to select documents that resemble a target corpus.

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents in proportion to their weights, without
replacement (Xie et al., "Data selection for language models via importance resampling", 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, shiftrightunsigned, xxhash64

from logweir.llm.arrays import mix64
from logweir.llm.frames import annotate, chunks, with_group_rank, sanitize_text
from logweir.llm.words import WORDS_AND_PUNCTUATION, Words


def fit_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, buckets: int = 2**18, prior: float = 10.0
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each n-gram hash bucket.

    Both inputs are counted without sampling. The target model rescales each raw-model bucket by
    observed over expected counts, with `prior` added to both to smooth rare n-grams. With no
    target text the models are identical. Null texts count as empty; rows are not deduplicated.
    """
    target_counts = count_ngrams(target_df, buckets)
    raw_counts = count_ngrams(raw_df, buckets) + 1 / buckets
    raw_model = raw_counts / raw_counts.sum()
    target_model = (
        raw_model * (target_counts + prior) / (raw_model * target_counts.sum() + prior)
    )
    return np.log(target_model / target_model.sum()) - np.log(raw_model)


def count_ngrams(documents_df: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                np.add.at(
                    partial_counts,
                    _extract_ngram_features(batch["text"][chunk], buckets)[1],
                    1,
                )
        nonzero_buckets = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "uses": partial_counts[nonzero_buckets]}
        )

    partial_counts_df = documents_df.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def add_importance_weights(
    documents_df: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Add `n_features` and `log_weight`; both are 0 if the text is null or has no tokens."""
    broadcast_ratios = documents_df.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> dict[str, np.ndarray]:
        text_indices, bucket_ids = _extract_ngram_features(
            texts, len(broadcast_ratios.value)
        )
        return {
            "n_features": np.bincount(text_indices, minlength=len(texts)),
            "log_weight": np.bincount(
                text_indices, broadcast_ratios.value[bucket_ids], len(texts)
            ),
        }

    return annotate(documents_df, compute_weights, "n_features long, log_weight double")


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `log_weight`, noisy `priority`, zero-based `rank` and `selected`.

    Exactly `k` rows are selected, or all rows if there are fewer. The noise is a hash of the seed
    and ID, so runs are reproducible and rows with the same ID (including null) get the same noise.
    Ties go to the smaller ID, and null weights sort last. No other column is returned or shuffled.
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12)
    priority = col("log_weight") - log(-log((random_bits + 0.5) / 2**52))
    scored_df = weighted_df.select(
        "doc_id",
        "log_weight",
        priority.alias("priority"),
        coalesce(-priority, lit(float("inf"))).alias("descending"),
    )
    ranked_df = with_group_rank(scored_df, [], ["descending", "doc_id"]).drop(
        "descending"
    )
    return ranked_df.withColumn("selected", col("rank") < k)


def _extract_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram, including punctuation."""
    words = Words(texts, WORDS_AND_PUNCTUATION)
    text_indices = words.owners()
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    # Hashing the difference maps every bigram of two identical tokens to the same bucket.
    features = np.concatenate(
        [hashes, mix64(hashes[bigram_starts] - hashes[bigram_starts + 1])]
    )
    bucket_ids = (features >> 32) * buckets >> 32
    return np.concatenate([text_indices, text_indices[bigram_starts]]), bucket_ids.view(
        np.int64
    )
