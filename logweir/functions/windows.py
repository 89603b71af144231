"""Input columns and status flags for collector window aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from logweir.functions.numbers import finite_or_zero
from logweir.functions.paths import strict_path
from logweir.functions.statuses import LISTED_CODES


def fields_with_defaults() -> list[Column]:
    """Return `path`, `client`, `status` and `response_time` with collector defaults applied."""
    return [
        strict_path().alias("path"),
        coalesce("remote_addr", lit("")).alias("client"),
        col("status"),
        finite_or_zero("response_time").alias("response_time"),
    ]


def status_class_flags() -> dict[str, Column]:
    """Map each column from `status_2xx` to `status_5xx` to the condition for counting a record."""
    status = col("status")
    return {
        f"status_{name}": status.isin(*codes) for name, codes in LISTED_CODES.items()
    }
