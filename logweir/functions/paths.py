"""Finding the path in a request line such as `GET /shop HTTP/1.1`.

Two rules are in use, and they disagree on malformed requests. Collectors, the validator and the
shard map use the strict one; monitors, dashboards and reports use the lenient one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    substring_index,
    when,
)

from logweir.functions.columns import ColumnOrName, null_to_false

UNKNOWN_PATH = "/unknown"

# Unicode whitespace plus the separator control characters U+001C to U+001F.
_WHITESPACE = r"\s\x1c-\x1f"
_SECOND_TOKEN = (
    rf"(?U)\A[{_WHITESPACE}]*[^{_WHITESPACE}]+[{_WHITESPACE}]+([^{_WHITESPACE}]+)"
)

_VALID_PATH = r"\A/[a-zA-Z0-9/._-]*\z"


def strict_path(request: ColumnOrName = "request") -> Column:
    """Extract the (possibly empty) text between the first two spaces, defaulting to `/unknown`."""
    prefix = substring_index(request, " ", 2)
    has_two_spaces = octet_length(prefix) < octet_length(request)
    return when(has_two_spaces, substring_index(prefix, " ", -1)).otherwise(
        UNKNOWN_PATH
    )


def lenient_path(request: ColumnOrName = "request") -> Column:
    """Extract the second whitespace-delimited token, defaulting to `/`."""
    # Append two `/` tokens as fallbacks for requests with fewer than two tokens.
    return regexp_extract(concat_ws(" ", request, lit("/ /")), _SECOND_TOKEN, 1)


def is_valid_path(path: ColumnOrName) -> Column:
    """Check whether the path is a slash followed only by ASCII letters, digits and `/._-`."""
    return null_to_false(rlike(path, lit(_VALID_PATH)))


def strip_query_string(path: ColumnOrName) -> Column:
    """Return the part of the path before the first `?`."""
    return substring_index(path, "?", 1)


def path_segments(path: ColumnOrName) -> Column:
    """Split a path into non-empty segments, excluding the query string."""
    return array_remove(split(strip_query_string(path), "/"), "")


def join_segments(segments: ColumnOrName) -> Column:
    """Join segments into a path; an empty array yields `/`."""
    return concat(lit("/"), array_join(segments, "/"))


def normalize_route(path: ColumnOrName) -> Column:
    """Strip the query string and replace numbers with `#` so similar paths group together."""
    return regexp_replace(strip_query_string(path), r"\d+", "#")
