"""Schemas for log records, window statistics and input tables."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

RECORD_SCHEMA: ColumnTypes = {
    "remote_addr": "string",
    "request": "string",
    "status": "int",
    "response_time": "double",
    "user_agent": "string",
    "ts": "timestamp",
}

# Grouping key of all record fields. Timestamps rarely tie, so sorting by them first is fastest.
RECORD_KEY = tuple(reversed(RECORD_SCHEMA))

# The user agent and timestamp are optional because some writers omit them.
REQUIRED_FIELDS = ("remote_addr", "request", "status", "response_time")

ARRIVAL_ORDER = ("received_at", "entry_id")

STATUS_CLASS_COLUMNS = ("status_2xx", "status_3xx", "status_4xx", "status_5xx")

WINDOW_STATS_SCHEMA: ColumnTypes = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "total_requests": "bigint",
    "avg_response_time": "double",
    "max_response_time": "double",
    "min_response_time": "double",
    **dict.fromkeys(STATUS_CLASS_COLUMNS, "bigint"),
    "unique_ips": "bigint",
    "top_path": "string",
}

# Traffic metrics that the monitor reports for each sliding window.
SNAPSHOT_SCHEMA: ColumnTypes = {
    "total_requests": "bigint",
    "status_distribution": "array<struct<status:int,count:bigint>>",
    "top_path": "string",
    "top_path_count": "bigint",
    "avg_response_time": "double",
    "p95_response_time": "double",
}

# Maps column names to JSON keys where they differ.
JSON_KEYS = {"ts": "timestamp", "window_start": "start", "window_end": "end"}

# JSON timestamps are RFC 3339 strings. These keys also accept numeric epoch seconds.
EPOCH_KEYS = {"timestamp"}

MESSAGE_POSITION_SCHEMA: ColumnTypes = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "access_log": {
        "entry_id": "bigint",
        "collector": "string",
        "received_at": "timestamp",
        **RECORD_SCHEMA,
    },
    "log_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "topic_messages": {
        **MESSAGE_POSITION_SCHEMA,
        "sent_at": "timestamp",
        "msg_key": "string",
        "msg_value": "string",
    },
    "window_reports": {
        "report_id": "bigint",
        "collector": "string",
        "published_at": "timestamp",
        **WINDOW_STATS_SCHEMA,
    },
    "path_shards": {
        "shard_id": "string",
        "paths": "array<string>",
        "worker_id": "string",
    },
}

# Non-nullable columns of the input tables.
NON_NULL_COLUMNS = {
    *("entry_id", "collector", "received_at"),
    *("line_id", "file_name", "raw_line"),
    *("topic", "partition_no", "msg_offset", "sent_at"),
    *("report_id", "published_at", "window_start", "window_end", "total_requests"),
    *("shard_id", "paths"),
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def json_key(column: str) -> str:
    """Return the JSON key for a column."""
    return JSON_KEYS.get(column, column)
