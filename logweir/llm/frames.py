"""Helpers for applying vectorized functions to DataFrames and adding the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.arrays import lengths_to_offsets, run_start_mask
from logweir.operators.joins import HOT_KEYS
from logweir.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    sum_before,
)
from logweir.session import settings
from logweir.sources.workspace import checkpoint

CHUNK_BYTES = 2**19
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * CHUNK_BYTES)}

_ROWS_PER_SALT = 100


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in `names`, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices of whole texts. Only a slice's last text can overrun `chunk_bytes`."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def releasing(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused memory to the OS when it finishes.

    Python workers are reused across tasks. Without this, the Arrow and NumPy allocators would each
    retain their peak allocation, and those peaks would add up across the operators a worker runs.
    """

    @wraps(step)
    def wrapper(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def annotate(
    documents: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each chunk of `text` and `extra_cols`, and add the columns it returns.

    Only these inputs are sent to Python, so other columns can have any type and are pruned as usual.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @arrow_udf(result_schema)
    @releasing
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch.field(0), chunk_bytes):
                columns = compute(*batch[chunk].flatten())
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()

    return with_struct_fields(
        documents,
        process_chunks(F.struct(sanitize_text(), *extra_cols)),
        result_schema.names,
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of a struct as columns.

    The `inline` generator blocks predicate pushdown, which would evaluate the struct again.
    """
    return df.select(*columns_except(df, names), inline(array(struct)))


def checkpoint_in_small_batches(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with Arrow batches limited to a few megabytes.

    This limits memory use, as the executor and the Python worker hold several copies of each batch.
    """
    with settings(df.sparkSession, SMALL_BATCH_CONF):
        return checkpoint(df)


def checkpoint_small_table(df: DataFrame) -> DataFrame:
    """Checkpoint a table far smaller than the corpus and coalesce it to one partition per core.

    With a partition count sized for the corpus, every downstream shuffle would write tiny files.
    """
    return checkpoint(df).coalesce(df.sparkSession.sparkContext.defaultParallelism)


def with_group_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `rank`, the zero-based row number within each group, and any other running `aggregates`.

    A unique tiebreaker lets a group be spread across tasks even if all its sort keys are equal.
    The tiebreaker is checkpointed so that it stays stable across task retries.
    """
    with_tiebreaker = checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
    ranked = with_running_aggregates(
        with_tiebreaker,
        keys,
        [*order_by, "_tie"],
        rank=sum_before(lit(1)),
        **aggregates,
    )
    return ranked.drop("_tie")


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: str, left_keys: DataFrame
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys with a hash of `salt_by` to reduce skew.

    Key frequencies come from `left_keys`, a materialized table with one row per row of `left`. Only
    the `HOT_KEYS` most frequent keys are broadcast; any other key has under 1/`HOT_KEYS` of the rows.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        left_keys.groupBy(join_key).count().where(col("count") > _ROWS_PER_SALT)
    )
    salts_per_key = least(ceil(col("count") / _ROWS_PER_SALT), lit(n_partitions)).alias(
        "_salts"
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), join_key)
        .limit(HOT_KEYS)
        .select(join_key, salts_per_key)
    )
    n_salts = coalesce("_salts", lit(1))
    salted_left = left.join(hot_keys, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
    replicated_right = right.join(hot_keys, join_key, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted_left.drop("_salts")
        .join(replicated_right.drop("_salts"), [join_key, "_salt"])
        .drop("_salt")
    )
