"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re

from pyspark.sql import SparkSession

_GLOB_OPERATOR = r"([\\*?\[\]{}])"

# Folders created by this process. This module never deletes anything else.
_OWNED_FOLDERS: set[str] = set()


def glob_escape(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(_GLOB_OPERATOR, r"\\\1", path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in one bulk call, or return an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def contains(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{glob_escape(folder)}/{pattern}"
    )
    return bool(fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, as it appears in listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a folder, or of the folder containing a file or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    absolute_path = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    literal_prefix = re.split(
        _GLOB_OPERATOR, absolute_path if fs.isFile(hadoop_path) else f"{absolute_path}/"
    )[0]
    return literal_prefix.count("/") - 1


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Rename a fully written folder to `target` so that readers see all its files at once."""
    fs, source_path = _get_filesystem_and_path(spark, written)
    if exists(spark, target) or not fs.rename(
        source_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"{written} could not be published as {target}")


def note_own(path: str) -> None:
    """Register the folder as created by this process."""
    _OWNED_FOLDERS.add(path)


def is_own(path: str) -> bool:
    """Return whether this process created the folder."""
    return path in _OWNED_FOLDERS


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder only if this process created it."""
    if is_own(path):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _OWNED_FOLDERS.discard(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
