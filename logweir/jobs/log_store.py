"""Access log storage with per-day compaction of small files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    xxhash64,
)

from logweir.functions.times import HOUR, to_time_slot, utc_date
from logweir.operators.joins import broadcast_if_small
from logweir.schemas import ARRIVAL_ORDER, TABLE_SCHEMAS, to_ddl
from logweir.sources import folders
from logweir.sources.batch_tables import MergeTable, keep_all
from logweir.sources.tables import empty_table, list_files, save_parquet
from logweir.sources.workspace import checkpoint

ROWS_PER_FILE = 500_000
MAX_ROWS_PER_FILE = 1_000_000

_LOG = TABLE_SCHEMAS["access_log"]
_RUN_PATH_PATTERN = r"/_compacted/runs/run=(\d+)/"


class LogStore:
    """A Parquet store of `access_log` rows in `log_date=<arrival date>` partitions at any depth.

    Compaction writes its output under `_compacted`, which streaming readers ignore, and then
    commits a manifest of the replaced files. The output only becomes visible with that commit, so
    a run can safely fail at any point. Files that arrive during a run are left for a later one.

    Replaced files are deleted only if this process wrote them. `replaced_files` lists the rest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = folders.qualify_path(spark, path)
        self._runs = f"{self.path}/_compacted/runs"
        manifest_path = f"{self.path}/_compacted/replaced"
        self._replaced = MergeTable(spark, manifest_path, {"path": "string"}, keep_all)

    def append(self, log: DataFrame) -> None:
        """Append rows as new files partitioned by date and hour, like a log collector's flush."""
        flush_dir = f"flush={uuid.uuid4().hex}"
        partition_cols = {
            "log_date": utc_date("received_at"),
            "hour": to_time_slot("received_at", HOUR),
        }
        save_parquet(
            log.select(*_LOG).withColumns(partition_cols),
            f"{self.path}/_new/{flush_dir}",
            *partition_cols,
        )
        folders.publish(
            self.spark, f"{self.path}/_new/{flush_dir}", f"{self.path}/{flush_dir}"
        )
        self._note_own_days(f"{self.path}/{flush_dir}")

    def read(self) -> DataFrame:
        """Return each row exactly once, with its `log_date` and its source path as `stored_file`."""
        return self._rows_of(self._live_files())

    def was_compacted(self) -> bool:
        """Return whether the store has been compacted and must therefore be read through `read`."""
        return self._replaced.last_batch() >= 0

    def replaced_files(self) -> DataFrame:
        """Return the `path` of each file that has been replaced but not yet deleted."""
        return self._files().join(self._replaced.read(), "path", "semi").select("path")

    def compact(
        self,
        rows_per_file: int = ROWS_PER_FILE,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> int:
        """Compact each day with new files, except the latest, and return the replaced file count.

        Each day is hash-partitioned into one file per `rows_per_file` rows, and each file is sorted
        in arrival order. A file that would exceed `max_rows_per_file` is split.
        """
        files = checkpoint(self._live_files())
        latest_date = files.agg(F.max("log_date")).scalar()
        pending_dates = files.filter(
            isnull("run") & (col("log_date") < latest_date)
        ).select("log_date")
        files_to_replace = checkpoint(files.join(pending_dates, "log_date", "semi"))
        if not (file_count := files_to_replace.count()):
            return 0

        df = self._rows_of(files_to_replace).drop("stored_file")
        run_id = self._replaced.last_batch() + 1
        files_per_date = df.groupBy("log_date").agg(
            ceil(count("*") / rows_per_file).alias("files")
        )
        partitioned = (
            df.join(broadcast_if_small(checkpoint(files_per_date)), "log_date")
            .select(
                *_LOG,
                "log_date",
                pmod(xxhash64("entry_id"), col("files")).alias("file"),
            )
            .repartition("log_date", "file")
            .sortWithinPartitions("log_date", "file", *ARRIVAL_ORDER)
        )
        run_path = f"{self._runs}/run={run_id}"
        save_parquet(
            partitioned,
            run_path,
            "log_date",
            "file",
            maxRecordsPerFile=str(max_rows_per_file),
        )
        self._replaced.write(files_to_replace, run_id)
        self._note_own_days(run_path)

        partition_dir = regexp_extract("path", "^(.*/log_date=[^/]*)/", 1)
        for (folder,) in (
            files_to_replace.select(partition_dir).distinct().toLocalIterator()
        ):
            folders.remove_if_owned(self.spark, folder)
        return file_count

    def _files(self) -> DataFrame:
        """List all data files with their `log_date` and compaction `run` (null if uncompacted)."""
        files = list_files(self.spark, self.path).select("path")
        if self.was_compacted():
            files = files.union(list_files(self.spark, self._runs).select("path"))
        log_date = regexp_extract("path", "^.*/log_date=([^/]*)/", 1).try_cast("date")
        partition_error = raise_error(
            concat("path", lit(" lies in no folder log_date=<day>"))
        )
        run_id = regexp_extract("path", _RUN_PATH_PATTERN, 1).try_cast("int")
        return files.withColumns(
            {"log_date": coalesce(log_date, partition_error), "run": run_id}
        )

    def _live_files(self) -> DataFrame:
        next_run_id = self._replaced.last_batch() + 1
        committed_files = self._files().filter(
            isnull("run") | (col("run") < next_run_id)
        )
        return committed_files.join(
            self._replaced.read(before=next_run_id), "path", "anti"
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        # Collecting is safe: Spark needs the file list on the driver to plan any scan.
        paths = [
            folders.glob_escape(row.path) for row in files.select("path").collect()
        ]
        if paths:
            df = self.spark.read.schema(to_ddl(_LOG)).parquet(
                *paths, recursiveFileLookup=True
            )
            file_path = col("_metadata.file_path")
        else:
            df = empty_table(self.spark, _LOG)
            file_path = lit("")
        return df.withColumns(
            {"log_date": utc_date("received_at"), "stored_file": file_path}
        )

    def _note_own_days(self, output_dir: str) -> None:
        for name in folders.names(self.spark, output_dir):
            if name.startswith("log_date="):
                folders.note_own(f"{output_dir}/{name}")
