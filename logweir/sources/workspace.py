"""Intermediate data kept on shared storage so that it survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from logweir.session import is_local, settings
from logweir.sources import folders


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a new temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None and not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = folder or _temporary_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/logweir/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder for copies of raw input and delete it on exit."""
    folder = new_folder(spark, purpose)
    folders.create(spark, folder)
    folders.note_own(folder)
    try:
        yield folder
    finally:
        folders.remove_if_owned(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit."""
    # Without coalescing, even a small DataFrame keeps all shuffle partitions and writes that many files.
    coalesce_config = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(rows.sparkSession, coalesce_config):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _temporary_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="logweir-", ignore_cleanup_errors=True)
