"""Incremental reads of new and growing log files, processing each line once."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    max_by,
    monotonically_increasing_id,
    when,
)

from logweir.operators.joins import broadcast_if_small
from logweir.schemas import RECORD_SCHEMA
from logweir.sources.batch_tables import MergeTable, merge_by_max
from logweir.sources.jsonl import list_parts, parse_lines, read_parts
from logweir.sources.workspace import checkpoint

FILES_PER_LOAD = 10_000

# `latest` is a part's max timestamp. `open_line` is its last line if that is not a JSON object.
_PROGRESS_SCHEMA = {
    "part": "string",
    "file_name": "string",
    "length": "bigint",
    "lines": "bigint",
    "latest": "timestamp",
    "open_line": "string",
}
_BLOCK_KEYS = ["file_name", "part", "block"]


@dataclass(frozen=True)
class IncrementalLoad:
    """A batch of new lines and the `progress` to commit after processing them.

    Each line has `file_name`, a 1-based `line_no`, `is_object`, the record fields, `raw_line` if it
    is not a JSON object, and `latest`, the running max of `ts` in its file including that line.
    """

    lines: DataFrame
    progress: DataFrame
    files: int


class FileProgressTracker(MergeTable):
    """Tracks the read offset of each file. A file is reread only when its length changes.

    A partially written last line is emitted again with the same line number once the writer
    completes it. Files must be append-only: truncation raises an error because the new lines
    can no longer be identified.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _PROGRESS_SCHEMA, merge_by_max(["part"], "length")
        )

    def loads(
        self, root: str, batch_id: int, files_per_load: int = FILES_PER_LOAD
    ) -> Iterator[IncrementalLoad]:
        """List `root` once and yield batches of the lines not loaded before `batch_id`.

        The caller must commit each load's progress under the next batch ID before fetching another.
        """
        progress_df = self.read(batch_id).selectExpr("part", "length AS known_length")
        listing_df = list_parts(self.spark, root).join(progress_df, "part", "left")
        changed_df = checkpoint(
            listing_df.filter("length != nvl(known_length, 0)").orderBy("part")
        )
        if truncated_part := changed_df.filter("length < known_length").first():
            raise ValueError(f"{truncated_part.path} is shorter than when it was read.")
        pending_parts = changed_df.select("part", "path").toLocalIterator()
        while batch := list(islice(pending_parts, files_per_load)):
            parsed_df = _parse_and_materialize(
                read_parts(self.spark, root, [row.path for row in batch])
            )
            blocks_df = checkpoint(
                _compute_block_offsets(parsed_df, self.read(batch_id))
            )
            parts_df = changed_df.filter(
                col("part").between(batch[0].part, batch[-1].part)
            )
            yield IncrementalLoad(
                _number_new_lines(parsed_df, blocks_df),
                _progress(blocks_df, parts_df),
                len(batch),
            )
            batch_id += 1


def _parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    """Parse and checkpoint lines, as files may grow between reads. `serial` records line order."""
    parsed_df = parse_lines(
        lines_df.withColumn("serial", monotonically_increasing_id())
    )
    return checkpoint(
        parsed_df.withColumn("raw_line", expr("IF(is_object, NULL, raw_line)"))
    )


def _progress(blocks_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Build one progress row per listed part, including compressed parts with no lines."""
    listing_df = parts_df.selectExpr("part", "file_name", "length", "0L AS n")
    return (
        blocks_df.unionByName(listing_df, allowMissingColumns=True)
        .groupBy("part", "file_name")
        .agg(
            F.max("length").alias("length"),
            F.sum("n").alias("lines"),
            F.max("latest").alias("latest"),
            max_by("last_line", "block").alias("open_line"),
        )
    )


def _number_new_lines(parsed_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Number new lines per input block so that no task has to process an entire file."""
    offsets_df = blocks_df.select(
        *_BLOCK_KEYS, "first_new", "lines_before", "latest_before", "open_line"
    )
    block_window = Window.partitionBy("part", "block").orderBy("serial")
    partial_line_changed = "serial = first_new - 1 AND open_line IS NOT NULL AND NOT raw_line <=> open_line"
    new_df = (
        parsed_df.join(broadcast_if_small(offsets_df), _BLOCK_KEYS)
        .filter(f"serial >= first_new OR {partial_line_changed}")
        .withColumn("line_no", expr("lines_before + serial - first_new + 1"))
        .withColumn("latest", greatest("latest_before", F.max("ts").over(block_window)))
    )
    return new_df.select(
        "file_name", "line_no", "is_object", *RECORD_SCHEMA, "raw_line", "latest"
    )


def _compute_block_offsets(parsed_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Compute each block's `first_new` serial and the line count and max timestamp before it."""
    last_malformed = F.max(expr("IF(is_object, NULL, struct(serial, raw_line))"))
    blocks_df = parsed_df.groupBy(*_BLOCK_KEYS, "length").agg(
        count("*").alias("n"),
        F.min("serial").alias("first"),
        F.max("ts").alias("latest"),
        when(
            last_malformed["serial"] == F.max("serial"), last_malformed["raw_line"]
        ).alias("last_line"),
    )
    file_progress_df = progress_df.groupBy("file_name").agg(
        F.sum("lines").alias("file_lines"), F.max("latest").alias("file_latest")
    )
    part_window = Window.partitionBy("file_name", "part").orderBy("block")
    file_window = Window.partitionBy("file_name").orderBy("part", "block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    new_count = col("n") - col("skipped")
    return (
        blocks_df.join(file_progress_df, "file_name", "left")
        .join(progress_df.select("part", "lines", "open_line"), "part", "left")
        .fillna(0, ["lines", "file_lines"])
        .withColumn("to_skip", col("lines") - F.sum("n").over(part_window) + col("n"))
        .withColumn("skipped", expr("least(greatest(to_skip, 0), n)"))
        .withColumns(
            {
                "first_new": col("first") + col("skipped"),
                "lines_before": col("file_lines")
                + F.sum(new_count).over(file_window)
                - new_count,
                "latest_before": greatest(
                    "file_latest", F.max("latest").over(preceding_window)
                ),
                "open_line": expr("IF(to_skip = skipped, open_line, NULL)"),
            }
        )
    )
