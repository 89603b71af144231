"""Parquet tables with idempotent writes keyed by batch ID.

Each batch writes to `batch=<id>` and is committed once Spark adds the `_SUCCESS` marker.
A batch retried after a failure overwrites only its own directory, so no data is lost or
duplicated and plain Parquet is sufficient. Every 16, 256 and 4,096 committed batches are
compacted into a single `batch=<first>-<last>` directory to limit the number of directories.

A process deletes only directories it wrote. `replaced_folders` lists the other superseded ones.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from logweir.schemas import ColumnTypes, to_ddl
from logweir.sources import folders
from logweir.sources.periods import PERIOD_COLUMN, with_day_partition
from logweir.sources.tables import empty_table, save_parquet

MergeFunction = Callable[[DataFrame], DataFrame]

_COMPACTION_SIZES = (4096, 256, 16)

# Retain superseded directories for this many batches so that in-flight reads can finish.
_GRACE_BATCHES = 16


class _BatchFolder(NamedTuple):
    """A directory and the inclusive range of batch IDs it covers."""

    first: int
    last: int
    path: str


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader.

    To avoid exposing duplicates to those readers, batches are compacted only if their directories
    can be deleted immediately. Tables with a `period` column are partitioned by day; see `periods`.
    """

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        self.spark = spark
        self.path = path
        self.columns = columns

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, then compact and clean up earlier batches as needed."""
        self._save(rows, f"{self.path}/batch={batch_id}")
        if batch_id >= min(_COMPACTION_SIZES):
            self._tidy(batch_id)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current table or its state before a batch, with an optional period filter."""
        return self._scan(self._current(before), where)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, which must not have been compacted yet."""
        return self._scan(
            [_BatchFolder(batch_id, batch_id, f"{self.path}/batch={batch_id}")]
        )

    def read_last_batch(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self._scan(self._current(None)[:1])

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return next(
            (batch.last for batch in self._list(before) if self._is_complete(batch)), -1
        )

    def replaced_folders(self) -> list[str]:
        """List superseded directories that are past the grace period and safe to delete."""
        cutoff = self.last_batch() - _GRACE_BATCHES
        retained_batches = self._current(before=cutoff)
        return [
            batch.path
            for batch in self._list(before=cutoff)
            if batch not in retained_batches
        ]

    def _tidy(self, batch_id: int) -> None:
        for size in _COMPACTION_SIZES:
            end = batch_id - batch_id % size
            batches = [
                batch for batch in self._current(end) if batch.first >= end - size
            ]
            if len(batches) > 1:
                self._fold(batches, f"{self.path}/batch={end - size}-{end - 1}")

    def _fold(self, batches: Sequence[_BatchFolder], target_path: str) -> None:
        if all(folders.is_own(batch.path) for batch in batches):
            self._save(self._scan(batches), target_path)
            for batch in batches:
                folders.remove_if_owned(self.spark, batch.path)

    def _save(self, rows: DataFrame, path: str) -> None:
        if PERIOD_COLUMN in self.columns:
            save_parquet(with_day_partition(rows.select(*self.columns)), path, "day")
        else:
            save_parquet(rows.select(*self.columns), path)
        folders.note_own(path)

    def _scan(
        self, batches: Sequence[_BatchFolder], where: Column | None = None
    ) -> DataFrame:
        if not batches:
            return empty_table(self.spark, self.columns)
        schema = (
            {**self.columns, "day": "bigint"}
            if PERIOD_COLUMN in self.columns
            else self.columns
        )
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        df = reader.parquet(*[batch.path for batch in batches])
        return (df if where is None else df.filter(where)).select(*self.columns)

    def _current(self, before: int | None) -> list[_BatchFolder]:
        """Return the committed directories that have not been superseded, newest first."""
        active: list[_BatchFolder] = []
        for batch in self._list(before):
            if (not active or batch.last < active[-1].first) and self._is_complete(
                batch
            ):
                active.append(batch)
        return active

    def _is_complete(self, batch: _BatchFolder) -> bool:
        return folders.exists(self.spark, f"{batch.path}/_SUCCESS")

    def _list(self, before: int | None) -> list[_BatchFolder]:
        """List batch directories newest first, with compacted ones before those they supersede."""
        names = folders.names(self.spark, self.path) if before != 0 else []
        batches = [
            _BatchFolder(
                int(match[1] or match[2]), int(match[2]), f"{self.path}/{name}"
            )
            for name in names
            if (match := re.fullmatch(r"batch=(?:(\d+)-)?(\d+)", name))
        ]
        prior_batches = (
            batch for batch in batches if before is None or batch.last < before
        )
        return sorted(prior_batches, key=lambda batch: (-batch.last, batch.first))


class HandoffTable(AppendTable):
    """A table consumed by a downstream streaming query, so its files must be immutable.

    Batches are published atomically, are not rewritten on retry, and are never compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: ColumnTypes, *partition_by: str
    ):
        super().__init__(spark, path, columns)
        self._partition_by = partition_by

    def _save(self, rows: DataFrame, path: str) -> None:
        if not folders.exists(self.spark, path):
            staging_path = f"{self.path}/_unfinished/rows"
            save_parquet(rows.select(*self.columns), staging_path, *self._partition_by)
            folders.publish(self.spark, staging_path, path)

    def _tidy(self, batch_id: int) -> None:
        pass


class MergeTable(AppendTable):
    """A keyed merge-on-read table of any size that supports batch upserts.

    Each batch writes one row per changed key, and `merge_fn` combines a key's rows on read or
    during compaction. Write cost therefore scales with the changes rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        merge_fn: MergeFunction,
    ):
        super().__init__(spark, path, columns)
        self._merge = merge_fn

    def _scan(
        self, batches: Sequence[_BatchFolder], where: Column | None = None
    ) -> DataFrame:
        df = super()._scan(batches, where)
        return self._merge(df).select(*self.columns) if len(batches) > 1 else df

    def _tidy(self, batch_id: int) -> None:
        super()._tidy(batch_id)
        for path in self.replaced_folders():
            folders.remove_if_owned(self.spark, path)

    def _fold(self, batches: Sequence[_BatchFolder], target_path: str) -> None:
        self._save(self._scan(batches), target_path)


class SnapshotTable(MergeTable):
    """A small table that each batch fully replaces. Readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        super().__init__(spark, path, columns, keep_all)

    def _list(self, before: int | None) -> list[_BatchFolder]:
        return [batch._replace(first=0) for batch in super()._list(before)]


def merge_by_max(keys: Sequence[str], order_col: str) -> MergeFunction:
    """Return a merge function for running totals that keeps each key's max `order_col` row."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        latest_values = max_by(struct(*value_cols), order_col).alias("newest")
        return rows.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")

    return merge


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for increments that sums all non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in keys
        ]
        return rows.groupBy(*keys).agg(*sum_exprs)

    return merge


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, for tables that are compacted only to reduce their file count."""
    return rows
