"""Replay a stored table in time order to run a streaming job on historical data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from logweir.functions.numbers import floor_div
from logweir.sources import folders
from logweir.sources.tables import materialize_partitioned, stream_parquet
from logweir.sources.workspace import scratch_folder


class Replay:
    """Publishes rows to `folder` in `parts` equal-width ranges of their non-null `time` column.

    The rows are staged once. Each iteration of `deliveries` then publishes the next range.
    """

    def __init__(self, rows: DataFrame, time: str, parts: int, scratch_path: str):
        self.folder = f"{scratch_path}/delivered"
        self._spark = rows.sparkSession
        self._columns = dict(rows.dtypes)
        micros = unix_micros(time)
        min_micros, max_micros = (
            rows.agg(F.min(micros), F.max(micros)).fillna(0).first()
        )
        part_index = floor_div(
            micros - min_micros, (max_micros - min_micros) // parts + 1
        )
        materialize_partitioned(
            rows.withColumn("part", part_index), f"{scratch_path}/waiting", "part"
        )
        folders.create(self._spark, self.folder)
        self.deliveries = self._deliver(f"{scratch_path}/waiting", parts)

    def stream(self) -> DataFrame:
        """Read the replay folder as a stream."""
        return stream_parquet(self._spark, self.folder, self._columns)

    def _deliver(self, staging_path: str, parts: int) -> Iterator[None]:
        for part_index in range(parts):
            if folders.exists(self._spark, f"{staging_path}/part={part_index}"):
                folders.publish(
                    self._spark,
                    f"{staging_path}/part={part_index}",
                    f"{self.folder}/{part_index}",
                )
            yield


@contextmanager
def replayed(rows: DataFrame, time: str, parts: int) -> Iterator[Replay]:
    """Yield a `Replay` and delete its copy of the rows on exit."""
    with scratch_folder(rows.sparkSession, "replay") as scratch_path:
        yield Replay(rows, time, parts, scratch_path)
