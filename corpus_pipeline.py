"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the `documents` schema. The stages set a small
Arrow batch size unless the session already has one configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from logweir.llm.decontamination import find_contamination
from logweir.llm.frames import SMALL_BATCH_CONF, column
from logweir.llm.language_id import fit_language_filters, identify_language
from logweir.llm.near_duplicates import drop_near_duplicates
from logweir.llm.queries import build_packing_plan, read_corpus_table
from logweir.llm.secret_scan import scan_secrets
from logweir.sources import folders
from logweir.sources.tables import save_parquet
from logweir.sources.workspace import new_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half of the n-grams match a language learned from `lang`.

    Documents with null text or no letters are always dropped. If there are no language labels to
    train on, no other documents are dropped.
    """
    _use_small_batches(spark)
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_wrap_row_in_struct(docs), filters)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping one lowest-id row per cluster.

    Documents with no words never match another document and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    The whole document is dropped because the text around a test question often reveals the answer.
    Documents with null text are kept, and an empty benchmark drops nothing.
    """
    _use_small_batches(spark)
    hits_df = find_contamination(
        _wrap_row_in_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return hits_df.filter("n_hit = 0").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`; other rows are unchanged."""
    _use_small_batches(spark)
    has_secrets = size("secrets") > 0
    n_chars = when(has_secrets, length("redacted_text")).otherwise(col("row.n_chars"))
    row = (
        col("row").withField("text", col("redacted_text")).withField("n_chars", n_chars)
    )
    return (
        scan_secrets(_wrap_row_in_struct(docs)).select(row.alias("row")).select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences; null text counts as a single end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage is materialized to shared storage, so losing an executor recomputes at most one
    stage. A stage's output is deleted once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    work_dir = new_folder(spark, "corpus")
    previous_path = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = f"{work_dir}/{name}"
        save_parquet(result, path)
        folders.note_own(path)
        if previous_path:
            folders.remove_if_owned(spark, previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Default to small batches to save executor memory; left set because stages evaluate lazily."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in `row`, so result columns cannot overwrite them."""
    return docs.select("text", struct(*map(column, docs.columns)).alias("row"))
