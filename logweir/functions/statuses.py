"""HTTP status code classification.

Reports classify codes by range. Collectors count only a fixed list of common codes per class, so
their class counts may not add up to the total.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    rpad,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column

# Status codes that collectors count in each class.
LISTED_CODES = {
    "2xx": (200, 201, 204),
    "3xx": (301, 302, 304),
    "4xx": (400, 403, 404),
    "5xx": (500, 502, 503),
}


def range_class(status: ColumnOrName = "status") -> Column:
    """Return the status class (`2xx` to `5xx`), or null for codes outside 200-599."""
    code = as_column(status)
    return when(
        code.between(200, 599), rpad(substring(code.cast("string"), 1, 1), 3, "x")
    )


def listed_class(status: ColumnOrName = "status") -> Column:
    """Return the status class for codes in `LISTED_CODES`, or null otherwise."""
    listed_codes = [code for codes in LISTED_CODES.values() for code in codes]
    return when(as_column(status).isin(listed_codes), range_class(status))


def is_client_error(status: ColumnOrName = "status") -> Column:
    """Check whether the status code is 400-499."""
    return as_column(status).between(400, 499)


def is_server_error(status: ColumnOrName = "status") -> Column:
    """Check whether the status code is 500-599."""
    return as_column(status).between(500, 599)


def is_error(status: ColumnOrName = "status") -> Column:
    """Check whether the status code is 400-599."""
    return as_column(status).between(400, 599)


def is_failing(
    requests: str, errors: str, min_requests: int, min_error_rate: float
) -> Column:
    """Check whether both the request count and the error rate meet their thresholds."""
    return (col(requests) >= min_requests) & (
        try_divide(errors, requests) >= min_error_rate
    )


def status_counts(count: ColumnOrName) -> Column:
    """Aggregate per-status rows into an array of (status, count) structs, sorted ascending."""
    return sort_array(collect_list(struct("status", as_column(count).alias("count"))))
