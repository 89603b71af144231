"""Incremental loading of log files into a table of cleaned, deduplicated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans.cleaning import filter_usable_rows
from logweir.schemas import REQUIRED_FIELDS, RECORD_SCHEMA, RECORD_KEY
from logweir.sources.batch_tables import AppendTable, MergeTable
from logweir.sources.file_progress import FILES_PER_LOAD, FileProgressTracker


class IncrementalLog:
    """Manages the `records`, `quarantine` and `loaded_files` tables in one output directory.

    Each batch commits by writing its file list last. An uncommitted batch is invisible to
    readers, and the next run reuses its batch id and overwrites it.
    """

    def __init__(self, spark: SparkSession, output: str):
        records_schema = {**RECORD_SCHEMA, "copies": "bigint", "first_file": "string"}
        quarantine_schema = {
            "file_name": "string",
            "line_no": "bigint",
            "raw_line": "string",
        }
        self._records = MergeTable(
            spark, f"{output}/records", records_schema, _merge_duplicates
        )
        self._rejected = AppendTable(spark, f"{output}/quarantine", quarantine_schema)
        self._files = FileProgressTracker(spark, f"{output}/loaded_files")

    def load_new_files(
        self, input_path: str, files_per_load: int = FILES_PER_LOAD
    ) -> int:
        """Load new files and appended lines under a path; return the number of files processed."""
        file_count, first_batch_id = 0, self._next_load()
        for batch_id, batch in enumerate(
            self._files.loads(input_path, first_batch_id, files_per_load),
            first_batch_id,
        ):
            clean_df = filter_usable_rows(batch.lines, REQUIRED_FIELDS)
            updates_df = clean_df.selectExpr(
                *RECORD_SCHEMA, "1L AS copies", "file_name AS first_file"
            )
            self._records.write(_merge_duplicates(updates_df), batch_id)
            self._rejected.write(batch.lines.filter("NOT is_object"), batch_id)
            self._files.write(batch.progress, batch_id)
            file_count += batch.files
        return file_count

    def records(self) -> DataFrame:
        """Return distinct clean records with their `copies` count and `first_file` (by name)."""
        return self._records.read(before=self._next_load())

    def quarantine(self) -> DataFrame:
        """Return the lines from loaded files that were malformed at read time."""
        return self._rejected.read(before=self._next_load())

    def loaded_files(self) -> DataFrame:
        """Return each loaded file's name and the number of `lines` read from it."""
        return (
            self._files.read().groupBy("file_name").agg(F.sum("lines").alias("lines"))
        )

    def _next_load(self) -> int:
        return self._files.last_batch() + 1


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RECORD_KEY).agg(
        F.sum("copies").alias("copies"), F.min("first_file").alias("first_file")
    )
