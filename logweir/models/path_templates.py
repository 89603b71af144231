"""Learning route templates, such as `/shop/sku/{id}/reviews`, from the requested paths.

A segment's *place* is its position, the number of segments in its path, the segment before it
with numbers blanked, its file extension and its form: a number, a code with digits, a slug of
several words, or one word. Numbers are identifiers. Others show by their long tail: a place with
many different rare values is *open*, whether they are hashes, slugs or user names. There every
code and slug is an identifier, but a word is judged by its own evidence, and stays a fixed part
of the route unless it is rare itself.

Only requests that the site served are evidence about its routes. So scanners can open a place for
the paths that they make up, but not for real ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from logweir.functions.paths import (
    join_segments,
    lenient_path,
    path_segments,
    normalize_route,
)
from logweir.functions.statuses import is_client_error, is_server_error
from logweir.functions.validation import is_valid_response_time
from logweir.operators.joins import skew_join
from logweir.operators.ranking import most_frequent
from logweir.sources.workspace import checkpoint

PLACEHOLDER = "{id}"

# A value is rare if its served requests fall below this count or this share of its context.
_MIN_REQUESTS = 5
_MIN_SHARE = 0.001

_POSITION_KEYS = ("position", "length", "parent", "extension", "form")
_EXTENSION = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z"


def traffic_by_template(log_df: DataFrame, min_cardinality: int = 20) -> DataFrame:
    """Return path, request and server error counts, mean latency and top path per template."""
    valid_response_time = when(is_valid_response_time(), col("response_time"))
    path_stats = log_df.groupBy(
        join_segments(path_segments(lenient_path())).alias("path")
    ).agg(
        count("*").alias("requests"),
        (count("*") - count_if(is_client_error())).alias("served"),
        count_if(is_server_error()).alias("errors"),
        F.sum(valid_response_time).alias("time_sum"),
        count(valid_response_time).alias("timed"),
    )
    return (
        with_template(path_stats, min_cardinality)
        .groupBy("template")
        .agg(
            count("*").alias("path_count"),
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("server_errors"),
            try_divide(F.sum("time_sum"), F.sum("timed")).alias("avg_response_time"),
            most_frequent("path", "requests").alias("example_path"),
        )
    )


def with_template(path_stats: DataFrame, min_cardinality: int = 20) -> DataFrame:
    """Add `template` to a table with one row per `path` and its `requests` and `served` counts.

    A context is high-cardinality if it has at least `min_cardinality` distinct rare values.
    """
    path_stats = checkpoint(path_stats)
    segments = checkpoint(_explode_segments(path_stats))
    stems = checkpoint(_classify_stems(segments, min_cardinality))
    masked_stem = when(col("is_identifier"), PLACEHOLDER).otherwise(col("stem"))
    segment = struct("position", concat(masked_stem, "extension").alias("segment"))
    templates = (
        skew_join(segments, stems, [*_POSITION_KEYS, "stem"], "paths")
        .groupBy("path")
        .agg(
            join_segments(sort_array(collect_list(segment))["segment"]).alias(
                "template"
            )
        )
    )
    return path_stats.join(templates, "path", "left").fillna({"template": "/"})


def _explode_segments(path_stats: DataFrame) -> DataFrame:
    """Return one row per path segment, with its context and its `stem` (extension removed)."""
    stem = col("stem")
    form = (
        when(stem.rlike(r"\A\d+\z"), "number")
        .when(stem.rlike(r"\d"), "code")
        .when(stem.rlike("[-_]"), "slug")
        .otherwise("word")
    )
    return (
        path_stats.withColumn("segments", path_segments("path"))
        .select("*", posexplode("segments").alias("position", "segment"))
        .select(
            "path",
            "requests",
            "served",
            "position",
            size("segments").alias("length"),
            normalize_route(expr("nvl(get(segments, position - 1), '')")).alias(
                "parent"
            ),
            regexp_extract("segment", _EXTENSION, 0).alias("extension"),
            regexp_replace("segment", _EXTENSION, "").alias("stem"),
        )
        .withColumn("form", form)
    )


def _classify_stems(segments: DataFrame, min_cardinality: int) -> DataFrame:
    """Return the `paths` count and `is_identifier` flag for each context and stem."""
    stems = checkpoint(
        segments.groupBy(*_POSITION_KEYS, "stem").agg(
            count("*").alias("paths"),
            F.sum("served").alias("served"),
            expr("2 * sum(served) > sum(requests) AS is_real"),
        )
    )
    contexts = stems.groupBy(*_POSITION_KEYS).agg(
        count("*").alias("stems"), F.sum("served").alias("total")
    )
    is_rare = expr(f"served < greatest({_MIN_REQUESTS}, {_MIN_SHARE} * total)")
    flagged_stems = checkpoint(
        skew_join(stems, contexts, _POSITION_KEYS, "stems").withColumn(
            "is_rare", is_rare
        )
    )
    rare_counts = flagged_stems.groupBy(*_POSITION_KEYS).agg(
        count_if("is_rare").alias("tail"),
        expr("count_if(is_rare AND is_real) AS real_tail"),
    )
    is_high_cardinality = f"IF(is_real, real_tail, tail) >= {min_cardinality}"
    is_identifier = (
        f"form = 'number' OR {is_high_cardinality} AND (form != 'word' OR is_rare)"
    )
    return skew_join(flagged_stems, rare_counts, _POSITION_KEYS, "tail").selectExpr(
        *_POSITION_KEYS, "stem", "paths", f"{is_identifier} AS is_identifier"
    )
