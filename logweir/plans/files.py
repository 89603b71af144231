"""Data profiling for JSON Lines files: valid lines, nulls, keys and value types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    isnull,
    lit,
    struct,
)

from logweir.sources.json_objects import decode_objects, json_type, with_json_object


def file_report(lines: DataFrame) -> DataFrame:
    """Report each file's blank, valid and malformed line counts and its records' time range."""
    is_record = col("is_object")
    is_blank = btrim("raw_line", lit(" \t")) == ""
    return (
        decode_objects(lines, "raw_line", {"ts": "timestamp"})
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_blank).alias("blank_lines"),
            count_if(is_record).alias("record_count"),
            count_if(~is_blank & ~is_record).alias("malformed_lines"),
            count_if(is_record & isnull("ts")).alias("untimed_records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Report each column's data type, row count and null count in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def observed_fields(lines: DataFrame) -> DataFrame:
    """Count records and files for each observed top-level key and JSON type."""
    return (
        with_json_object(lines, "raw_line", "map<string, variant>")
        # A plain `explode` would add a filter on the object's size, which parses the text again.
        .select("file_name", explode_outer("json_object"))
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("key").alias("record_count"),
            count_distinct("file_name").alias("file_count"),
        )
        .filter("record_count > 0")
    )
