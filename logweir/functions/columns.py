"""Helpers for column arguments and null-safe conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return coalesce(condition, lit(False))
