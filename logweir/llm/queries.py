"""Predefined corpus queries that take a SparkSession and the folder of input tables.

Each query runs one operator over a full table with its standard settings. Results contain counts
and digests instead of long texts, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from logweir.llm.decontamination import find_contamination
from logweir.llm.frames import checkpoint_in_small_batches, sanitize_text
from logweir.llm.hash_ring import assign_shards
from logweir.llm.importance import fit_log_ratios, gumbel_top_k, add_importance_weights
from logweir.llm.language_id import fit_language_filters, identify_language
from logweir.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from logweir.llm.packing import pack_sequences
from logweir.llm.repeats import remove_repeats
from logweir.llm.secret_scan import PLAIN_KINDS, scan_secrets
from logweir.llm.tokens import tokenize_into_pieces, get_tokenizer_path

SHARDS = 24
SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def quality_sample(
    spark: SparkSession, folder: str, target_examples: int = 50_000
) -> DataFrame:
    """Compute importance weights and flag the documents selected for the high-quality sample.

    The target set holds up to `target_examples` documents labelled high-quality and not toxic,
    sampled by ID hash. The sampling fraction is the share of labels that are high-quality, or the
    whole corpus if there are no labels.
    """
    documents = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    high_quality_ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    target_ids = high_quality_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        target_examples
    )
    target = documents.join(broadcast(target_ids), "doc_id", "left_semi")
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    weighted = add_importance_weights(documents, fit_log_ratios(target, documents))
    return gumbel_top_k(weighted, round(sample_fraction * documents.count()))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(read_corpus_table(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, folder).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_corpus_table(spark, folder))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning piece checksums and placements without token IDs."""
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, wordwise=True, with_ids=False
    )
    # The piece rows are small, and checkpointing them avoids a second Python worker per task.
    return pack_sequences(checkpoint_in_small_batches(pieces), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, folder), SimilarityConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as duplicate 35-grams, and hash the rest."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(sanitize_text("kept_text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest for `PLAIN_KINDS`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a third of the corpus when fitting filters."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus_table(spark, folder).withColumn("held_out", is_held_out)
    filters = fit_language_filters(documents.filter("NOT held_out"))
    return identify_language(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
