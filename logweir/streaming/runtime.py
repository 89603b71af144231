"""Lifecycle management (start, drain, stop) for jobs with one or more streaming queries."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from threading import Event
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.session import is_local, settings
from logweir.sources.tables import MICROSECOND_TIMESTAMP_CONFIG

Sinks = dict[str, DataStreamWriter]

_TIMER = "timer"

_STREAM_SETTINGS = {
    **MICROSECOND_TIMESTAMP_CONFIG,
    # Stopping during the first batch can leave a temporary file, which must not block a restart.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Counters that never expire outgrow the heap, so state is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store tables and checkpoints in one output directory.

    A new instance with the same directory resumes from the last checkpoint without losing or
    duplicating rows. An instance can also be created just to read the tables. When used as a
    context manager, a running job is stopped on exit.
    """

    default_interval = "5 seconds"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._final_drain: Callable[[], object] | None = None
        self._queries: dict[str, StreamingQuery] = {}
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type:
            self._halt()
        else:
            self.stop()

    @abstractmethod
    def sinks(self, stream: DataFrame) -> Sinks:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def stages(self, stream: DataFrame) -> Iterator[Sinks]:
        """Yield each stage's sinks, starting with `sinks`. Later stages read upstream output."""
        yield self.sinks(stream)

    def figures(self) -> DataFrame | None:
        """Return metrics to display while the job runs, or None if none are cheap to read."""
        return None

    def start(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Process the stream in the background, updating the outputs once per trigger interval."""
        self._launch(stream, processingTime=interval or self.default_interval)
        self._final_drain = lambda: self.drain(stream)
        return self

    def drain(self, stream: DataFrame) -> Self:
        """Process all currently available input, then return."""
        self._launch(stream, availableNow=True)
        self._settings.close()
        return self

    def catch_up(self) -> None:
        """Block until the running job has processed all available input."""
        for name, query in self._queries.items():
            if name == _TIMER:
                _await_full_batch(query)
            else:
                query.processAllAvailable()

    def watch(self, until: Event) -> Iterator[DataFrame]:
        """Yield `figures()` after new batches until the event is set. Raise if a query fails."""
        data_queries = [
            query for name, query in self._queries.items() if name != _TIMER
        ]
        reported_batch_ids = [-1] * len(data_queries)
        while not until.wait(0.2) and self._still_active(*self._queries, seconds=0.01):
            latest_batch_ids = [_last_batch_with_rows(query) for query in data_queries]
            if (
                latest_batch_ids != reported_batch_ids
                and (metrics_df := self.figures()) is not None
            ):
                reported_batch_ids = latest_batch_ids
                yield metrics_df

    def stop(self) -> None:
        """Stop a running job after its current batch, then drain any remaining input."""
        for query in self._queries.values():
            _stop_between_batches(query)
        self._halt()
        drain, self._final_drain = self._final_drain, None
        if drain:
            drain()

    def _launch(self, stream: DataFrame, **trigger: str | bool) -> None:
        for sinks in self.stages(stream):
            self._start_sinks(sinks, **trigger)
            # availableNow only reads data present at query start, so stages must run sequentially.
            while trigger.get("availableNow") and self._still_active(*sinks):
                pass

    def _start_sinks(self, sinks: Sinks, **trigger: str | bool) -> None:
        self._settings.enter_context(settings(self.spark, _stream_settings(self.spark)))
        try:
            for name, sink in sinks.items():
                checkpoint_dir = f"{self.output}/checkpoints/{name}"
                self._queries[name] = sink.trigger(**trigger).start(
                    checkpointLocation=checkpoint_dir
                )
        except BaseException:
            self._halt()
            raise

    def _still_active(self, *names: str, seconds: float = 1) -> bool:
        """Wait on each query and return whether any is active. On failure, stop all and re-raise."""
        try:
            return not all(
                [self._queries[name].awaitTermination(seconds) for name in names]
            )
        except BaseException:
            self._halt()
            raise

    def _halt(self) -> None:
        for query in self._queries.values():
            query.stop()
        self._settings.close()


def foreach_batch_sink(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that passes each batch's new rows or updated aggregates to `process_batch`."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def periodic_sinks(spark: SparkSession, action: Callable[[], object]) -> Sinks:
    """Build a timer sink for polling that runs `action` once per interval and once per drain."""
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return {_TIMER: foreach_batch_sink(rate_stream, lambda *_: action())}


def aggregate_with_new_flag(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, adding an `is_new` flag for keys first seen in the current batch.

    Unlike `dropDuplicates`, this combines duplicates before the shuffle, so hot keys cause no skew.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def _last_batch_with_rows(query: StreamingQuery) -> int:
    progress = query.lastProgress
    # An idle progress update already reports the ID of the next batch.
    return (
        progress.batchId - ("addBatch" not in progress.durationMs) if progress else -1
    )


def _await_full_batch(query: StreamingQuery) -> None:
    """Wait for two batches to complete, so the second is guaranteed to start after this call."""
    for _ in range(2):
        previous_batch_id = _last_batch_with_rows(query)
        while _last_batch_with_rows(
            query
        ) == previous_batch_id and not query.awaitTermination(0.05):
            pass


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(0.01)
    query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    # Every partition opens a state store in each batch, so use one per core in local mode.
    local_overrides = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STREAM_SETTINGS | local_overrides if is_local(spark) else _STREAM_SETTINGS
