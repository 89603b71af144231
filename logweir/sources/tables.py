"""Parquet readers and writers for the declared input tables and all outputs."""

from pyspark.sql import DataFrame, SparkSession

from logweir.schemas import NON_NULL_COLUMNS, TABLE_SCHEMAS, ColumnTypes, to_ddl
from logweir.session import settings
from logweir.sources import folders

# Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
MICROSECOND_TIMESTAMP_CONFIG = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Keeping a writer open for each output partition avoids sorting the rows before the write.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a declared input table from `<folder>/<table_name>.parquet`."""
    return read_input(
        spark, f"{folder}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a declared input table in place as a file stream."""
    return stream_parquet(
        spark, f"{folder}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_input(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read external Parquet data with `schema`, raising `ValueError` if a column is missing."""
    df = spark.read.parquet(path)
    if missing_cols := [name for name in schema if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    if df.dtypes == list(schema.items()):
        return df
    return read_parquet(spark, path, schema).select(*schema)


def read_parquet(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read this library's Parquet output with an explicit schema, so empty tables also work."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders; each batch reads all new files.

    Future files cannot be validated up front, so a job fails at runtime when it uses a required
    column that is null or missing.
    """
    discovered_cols = spark.read.schema("_none int").parquet(path).columns
    if folders.is_file(spark, path):
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        folder, separator, name = folders.glob_escape(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(schema))
    stream = reader.parquet(
        path, recursiveFileLookup=schema.keys().isdisjoint(discovered_cols)
    )
    null_check = "coalesce({0}, raise_error('The input lacks the column {0}')) AS {0}"
    return stream.selectExpr(
        [
            null_check.format(name) if name in NON_NULL_COLUMNS else name
            for name in schema
        ]
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `path` and `length` of all files in a folder, without opening them.

    As usual in Spark, names starting with `_` or `.` are ignored.
    """
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def save_parquet(df: DataFrame, path: str, *partition_by: str, **options: str) -> None:
    """Overwrite the table at `path`, creating any missing folders."""
    _write(
        df, path, partition_by, "overwrite", partitionOverwriteMode="static", **options
    )


def append_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append to the table at `path`, creating it if needed."""
    _write(df, path, partition_by, "append")


def materialize_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back."""
    save_parquet(df, path, *partition_by)
    return read_parquet(df.sparkSession, path, dict(df.dtypes))


def materialize_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Like `materialize_parquet`, but partition by a low-cardinality column in a single pass."""
    with settings(df.sparkSession, _CONCURRENT_WRITER_CONFIG):
        return materialize_parquet(df, path, partition_col)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions of the table at `path` that are present in `df`."""
    _write(df, path, partition_by, "overwrite", partitionOverwriteMode="dynamic")


def empty_table(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from query plans."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def _write(
    df: DataFrame, path: str, partition_by: tuple[str, ...], mode: str, **options: str
) -> None:
    with settings(df.sparkSession, MICROSECOND_TIMESTAMP_CONFIG):
        df.write.options(**options).parquet(
            path, mode, partitionBy=list(partition_by) or None
        )
