"""Catalog of the built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from logweir.queries import estimates, quality, streams, topics, traffic, windows
from logweir.queries import files as file_queries

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            file_queries,
            quality,
            traffic,
            windows,
            topics,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return a DuckDB statement over the input tables for each query with an exact result.

    The statements favor simplicity over scalability. Each includes the shared views from
    `sql/views` that it references.
    """
    return {name: with_views(sql) for name, sql in _read_sql(_SQL_DIR).items()}


def with_views(statement: str) -> str:
    """Prepend the shared views that a statement references as CTEs."""
    ctes = [
        f"{name} AS (\n{with_views(view)})"
        for name, view in _read_sql(_SQL_DIR / "views").items()
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )


def _read_sql(directory: Traversable) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    statements = {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
    return dict(sorted(statements.items()))
