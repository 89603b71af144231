"""Readers and writers for JSON Lines log files.

A log file is either a regular file, named by its path relative to the input folder, or a
partition folder `file_name=<URL-encoded name>` whose *part* files were written in parallel. A
regular file counts as a single part. Subfolders are read recursively, but as usual in Spark,
names starting with `_` or `.` are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from logweir.schemas import RECORD_SCHEMA, to_ddl
from logweir.sources import folders
from logweir.sources.json_objects import (
    WRITE_OPTIONS,
    decode_objects,
    json_fields,
    json_schema,
)
from logweir.sources.tables import list_files

_PARTITION_PREFIX = "file_name="
# The partition name Spark uses for null or empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under `path` as `file_name` and `raw_line`. The path must exist."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return _with_file_names(lines, path).select(
        "file_name", col("value").alias("raw_line")
    )


def list_parts(spark: SparkSession, root: str) -> DataFrame:
    """List each `part` under `root`, which must exist, with `file_name`, `path` and `length`."""
    return _with_file_names(list_files(spark, root), root).select(
        "part", "file_name", "path", "length"
    )


def read_parts(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read lines from part files, with their `part`, file `length` and split offset (`block`)."""
    lines = spark.read.text(
        list(map(folders.glob_escape, paths)), recursiveFileLookup=True
    )
    return _with_file_names(lines, root).selectExpr(
        "file_name",
        "part",
        "_metadata.file_size AS length",
        "_metadata.file_block_start AS block",
        "value AS raw_line",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Append rows with the `log_lines` schema to `path` as text, partitioned by file name."""
    # Range partitioning keeps a small file in one part and spreads a large one over many tasks.
    sort_cols = ["file_name", "line_id"]
    encoded_df = lines.withColumn("file_name", url_encode("file_name"))
    sorted_df = encoded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.select("file_name", "raw_line").write.mode("append").partitionBy(
        "file_name"
    ).text(path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding `is_object` and the record fields."""
    return decode_objects(lines, "raw_line", RECORD_SCHEMA)


def line_records(lines: DataFrame) -> DataFrame:
    """Parse lines into records, dropping any that are not JSON objects."""
    return parse_lines(lines).filter("is_object").drop("is_object", "raw_line")


def write_records(records: DataFrame, path: str) -> None:
    """Append records to `path`, one JSON line each."""
    records.select(*json_fields(RECORD_SCHEMA)).write.mode("append").options(
        **WRITE_OPTIONS
    ).json(path)


def record_sink(records: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Build a sink that writes each record as a JSON line exactly once, even across restarts."""
    lines = records.select(*json_fields(RECORD_SCHEMA), *partition_by)
    sink = lines.writeStream.format("json").options(path=path, **WRITE_OPTIONS)
    return sink.partitionBy(*partition_by)


def read_written_records(
    spark: SparkSession, path: str, *partition_by: str
) -> DataFrame:
    """Read the output of `write_records` or `record_sink`, failing on malformed lines."""
    schema = {**json_schema(RECORD_SCHEMA), **dict.fromkeys(partition_by, "string")}
    reader = spark.read.schema(to_ddl(schema))
    return reader.json(path, mode="FAILFAST").toDF(*RECORD_SCHEMA, *partition_by)


def _with_file_names(df: DataFrame, root: str) -> DataFrame:
    """Add `part`, the path relative to `root`, and the `file_name` of its log file."""
    path = col("_metadata.file_path")
    depth = folders.depth(df.sparkSession, root)
    root_prefix = when(
        path.contains("://"), substring_index(path, "/", depth + 3)
    ).otherwise(substring_index(path, "/", depth + 1))
    folder = substring_index(substring_index("part", "/", -2), "/", 1)
    encoded_name = replace(
        substring_index(folder, _PARTITION_PREFIX, -1), lit(_HIVE_DEFAULT_PARTITION)
    )
    parent_path = substring_index("part", _PARTITION_PREFIX, 1)
    decoded_name = concat(parent_path, url_decode(_unescape_path(encoded_name)))
    file_name = when(folder.startswith(_PARTITION_PREFIX), decoded_name).otherwise(
        col("part")
    )
    relative_path = _unescape_path(substr(path, length(root_prefix) + 2))
    return df.withColumn("part", relative_path).withColumn("file_name", file_name)


def _unescape_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
