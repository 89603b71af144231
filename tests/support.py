"""Test helpers for building input tables and comparing results regardless of row order."""

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from io import StringIO
from operator import itemgetter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logweir.schemas import TABLE_SCHEMAS, to_ddl
from logweir.sources.kafka import Kafka
from logweir.sources.tables import save_parquet, stream_parquet

Record = dict[str, Any]

BASE_TIME = datetime(2025, 3, 29, tzinfo=UTC)


def get_sample_tables_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_log_entry(entry_id: int, seconds: float = 0, **overrides: Any) -> Record:
    """Build a valid `access_log` row whose event and arrival times default to `seconds`."""
    return {
        "entry_id": entry_id,
        "collector": "east",
        "received_at": timestamp_at(seconds),
        "remote_addr": "192.0.2.1",
        "request": "GET /shop HTTP/1.1",
        "status": 200,
        "response_time": 0.25,
        "user_agent": "Browser/1.0",
        "ts": timestamp_at(seconds),
    } | overrides


def make_message(
    offset: int, value: str | None, seconds: float = 0, **overrides: Any
) -> Record:
    """Build a `topic_messages` row, on the `logs` input topic by default."""
    return {
        "topic": "logs",
        "partition_no": 0,
        "msg_offset": offset,
        "sent_at": timestamp_at(seconds),
        "msg_key": None,
        "msg_value": value,
    } | overrides


def make_request_json(path: str, **overrides: Any) -> str:
    """Build a valid log record as a JSON string, with no timestamp by default."""
    record = {
        "remote_addr": "192.0.2.1",
        "request": f"GET {path} HTTP/1.1",
        "status": 200,
    }
    return json.dumps(record | {"response_time": 0.5} | overrides)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from records using the schema of the named input table."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame(
        [[row[key] for key in schema] for row in records], to_ddl(schema)
    )


def write_tables(
    spark: SparkSession, tables_dir: Path, tables: Mapping[str, Iterable[Record]]
) -> str:
    """Write input tables in the Parquet layout the queries expect and return their directory."""
    for name, records in tables.items():
        save_parquet(table(spark, name, records), f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append input rows to."""

    def __init__(self, spark: SparkSession, name: str, parent_dir: Path):
        self._spark = spark
        self._name = name
        self.folder = str(parent_dir / name)
        Path(self.folder).mkdir()

    def add(self, records: Iterable[Record]) -> DataFrame:
        """Append the records as a single file and return the streaming DataFrame."""
        table(self._spark, self._name, records).coalesce(1).write.parquet(
            self.folder, "append"
        )
        return self.stream()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future files."""
        return stream_parquet(self._spark, self.folder, TABLE_SCHEMAS[self._name])


@dataclass(frozen=True)
class RecordingKafka(Kafka):
    """A Kafka test double that records messages instead of sending them to a broker."""

    sent: list[dict] = field(default_factory=list)

    def send(self, messages: DataFrame) -> None:
        self.sent.extend(rows(messages))


def delete_batch_commits(output_dir: str, batch_id: int) -> None:
    """Delete a batch's commits to force a replay, simulating a crash between write and commit."""
    commit_files = list(Path(output_dir).glob(f"checkpoints/*/commits/{batch_id}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


def read_log_rows(tables_dir: str, *non_null_columns: str) -> list[Record]:
    """Read the access log, dropping rows with a null in any of the given columns."""
    records = pq.read_table(f"{tables_dir}/access_log.parquet").to_pylist()
    return [
        row
        for row in records
        if all(row[name] is not None for name in non_null_columns)
    ]


def path_of(row: Record) -> str:
    """Extract the request path using the lenient parsing rule."""
    tokens = (row["request"] or "").split()
    return tokens[1] if len(tokens) > 1 else "/"


def has_plausible_status(row: Record) -> bool:
    """Return whether the status code is in the range 100-599."""
    return row["status"] is not None and 100 <= row["status"] <= 599


def has_plausible_time(row: Record) -> bool:
    """Return whether the response time is in the range 0-60 seconds."""
    return row["response_time"] is not None and 0 <= row["response_time"] <= 60


def group_records(
    records: Iterable[Record], key: Callable[[Record], Any]
) -> dict[Any, list[Record]]:
    """Group records by the given key function."""
    groups: dict[Any, list[Record]] = {}
    for row in records:
        groups.setdefault(key(row), []).append(row)
    return groups


def values(result: DataFrame | Iterable[Record], *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    return sorted(map(itemgetter(*columns), rows(result)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def rows(result: DataFrame | pa.Table | Iterable[Record]) -> list[Record]:
    """Collect a result as a list of dicts with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `tables_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual, expected = (
        sorted(rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\n  found {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: Record) -> tuple[list[str], list[str]]:
    row_values = [row[name] for name in sorted(row)]
    non_float_keys = [
        str(value.astimezone(UTC)) if isinstance(value, datetime) else repr(value)
        for value in row_values
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.9e}" for value in row_values if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
