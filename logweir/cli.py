"""Command-line interface. Arguments are derived from function and job signatures in `commands`."""

import inspect
import signal
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logweir import commands
from logweir.queries.catalog import named_queries
from logweir.schemas import TABLE_SCHEMAS
from logweir.session import build_session
from logweir.sources.kafka import Kafka
from logweir.sources.messages import ENTRY_TOPIC, STATS_TOPIC
from logweir.sources.tables import read_input, stream_parquet
from logweir.streaming.intake import Intake
from logweir.streaming.monitor import LiveTail, stream_from_latest
from logweir.streaming.runtime import StreamJob

# Maps each Kafka source name to the starting offsets for a new job.
_KAFKA_SOURCES = {"kafka": "latest", "kafka:earliest": "earliest"}

_LIVE_PREVIEW_ROWS = 3


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "log_files": {"help": "a JSON-lines file, or a folder of them"},
    "access_log": {"help": "Parquet with the columns of access_log"},
    "shards": {"help": "Parquet with the columns of path_shards"},
    "store": {
        "help": "Parquet with the columns of access_log, in folders log_date=<day>"
    },
    "table": {"help": "a Parquet file or folder"},
    "tables": {"help": "the folder that holds the input tables"},
    "output": {"help": "the folder for the job's tables and checkpoints"},
    "save_to": {
        "help": "store the whole result in this folder, under the query's name"
    },
    "add_from": {"help": "first add the rows of this access log to the archive"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(named_queries()),
        "metavar": "name",
    },
    "statement": {"help": "Spark SQL"},
    "strict_octets": {"help": "reject address groups over 255", "action": "store_true"},
    "day": {"help": "rebuild only this UTC date", "type": date.fromisoformat},
    "period": {
        "help": "only windows between two ISO times (UTC)",
        "type": _instant,
        "nargs": 2,
    },
    "sizes": {"help": "window lengths in seconds", "type": int, "nargs": "+"},
    "keep_hours": {"help": "the age up to which addresses are kept", "type": int},
    "window_seconds": {"help": "the length of a window", "type": int},
    "slide_seconds": {
        "help": "the time from one window's start to the next",
        "type": int,
    },
    "wait_seconds": {
        "help": "how long an ended window waits for late records",
        "type": int,
    },
    "tick_seconds": {
        "help": "the time between two updates of an open window",
        "type": int,
    },
    "rows_per_file": {"help": "the rows that a merged file should hold", "type": int},
    "max_rows_per_file": {"help": "the rows that a merged file may hold", "type": int},
    "clean_topic": {"help": "the topic to which valid, distinct records are sent"},
    "topic": {"help": "the topic of log entries"},
    "stats_topic": {"help": "the topic of window statistics"},
    "min_requests": {
        "help": "the fewest requests that can raise an alert",
        "type": int,
    },
    "min_share": {
        "help": "the share of server errors that raises an alert",
        "type": float,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    options.pop("run")(build_session(), **options)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace holds the `run` handler and its arguments."""
    parser = ArgumentParser(
        prog="logweir", description="Access-log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(name: str, target: Callable, handler: Callable) -> ArgumentParser:
        docstring = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    for function in commands.BATCH_COMMANDS:
        _add_parameters(add_command(function.__name__, function, function), function)
    for table, jobs in commands.STREAM_JOBS.items():
        for name, job_class in jobs.items():
            subparser = add_command(
                name, job_class, partial(_run_stream, job_class, table)
            )
            _add_stream_arguments(subparser, table, job_class)
            _add_parameters(subparser, job_class)
    return parser


def _add_parameters(parser: ArgumentParser, target: Callable) -> None:
    """Add the target's parameters as options if they have a default, otherwise as positionals."""
    for name, parameter in inspect.signature(target).parameters.items():
        if name not in _ARGUMENTS:
            continue
        kwargs = dict(_ARGUMENTS[name])
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
            continue
        if parameter.default:
            kwargs["help"] += " (default: %(default)s)"
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
        )


def _add_stream_arguments(
    parser: ArgumentParser, table: str, job_class: type[StreamJob]
) -> None:
    sources = [f"Parquet files with the columns of {table}"]
    if table == "topic_messages":
        sources += [
            f"'{name}' for the broker from its {offset}"
            for name, offset in _KAFKA_SOURCES.items()
        ]
    # The source is optional for ingestion jobs, which can run on log files alone.
    source_arg = "--source" if issubclass(job_class, Intake) else "source"
    parser.add_argument(source_arg, help=", or ".join(sources))
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then exit"
    )
    parser.add_argument(
        "--interval",
        default=job_class.default_interval,
        help="how often to flush and refresh (default: %(default)s)",
    )


def _run_stream(
    job_class: type[StreamJob],
    table: str,
    spark: SparkSession,
    source: str | None,
    interval: str,
    once: bool,
    **options: Any,
) -> None:
    """Process available data, or stream with live metrics until signaled, then show the result."""
    if "shards" in options:
        options["shards"] = read_input(
            spark, options["shards"], TABLE_SCHEMAS["path_shards"]
        )
    job = job_class(spark, **options)
    stream = _open_source(job, table, source) if source else None
    if once:
        job.drain(stream)
    else:
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        with job.start(stream, interval):
            for metrics_df in job.watch(until=stop_event):
                metrics_df.show(_LIVE_PREVIEW_ROWS, truncate=60)
    commands.show(job.result())


def _open_source(job: StreamJob, table: str, source: str) -> DataFrame:
    if table == "topic_messages" and source in _KAFKA_SOURCES:
        topics = [job.topic] if job.topic else [ENTRY_TOPIC, STATS_TOPIC]
        return Kafka.from_environment().subscribe(
            job.spark, *topics, start=_KAFKA_SOURCES[source]
        )
    if isinstance(job, LiveTail):
        return stream_from_latest(job.spark, source)
    return stream_parquet(job.spark, source, TABLE_SCHEMAS[table])
