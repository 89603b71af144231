"""The four record validation rules. A null field fails its rule."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    lit,
    when,
)

from logweir.functions.addresses import has_address_shape, has_valid_octets
from logweir.functions.columns import ColumnOrName, as_column, null_to_false
from logweir.functions.numbers import plain_decimal
from logweir.functions.paths import is_valid_path, strict_path

# Error types, in reporting order.
INVALID_IP = "Invalid IP"
INVALID_PATH = "Invalid path"
INVALID_STATUS = "Invalid status"
INVALID_TIME = "Invalid response time"
ERROR_KINDS = (INVALID_IP, INVALID_PATH, INVALID_STATUS, INVALID_TIME)


def is_valid_status(status: ColumnOrName = "status") -> Column:
    """Check whether the status code is 100-599. Nulls propagate to allow predicate pushdown."""
    return as_column(status).between(100, 599)


def is_valid_response_time(response_time: ColumnOrName = "response_time") -> Column:
    """Check whether the response time is 0-60 seconds. NaN is invalid, and nulls propagate."""
    return as_column(response_time).between(0.0, 60.0)


def mean_valid_response_time() -> Column:
    """Average the valid response times; return null if there are none."""
    return avg(when(is_valid_response_time(), col("response_time")))


def rule_checks(strict_octets: bool = False) -> dict[str, Column]:
    """Map each error type to a condition that is true when the record passes that rule.

    By default only the IP address format is checked, so `999.1.1.1` passes; `strict_octets`
    also limits each octet to 255.
    """
    return {
        INVALID_IP: has_valid_octets() if strict_octets else has_address_shape(),
        INVALID_PATH: isnotnull("request") & is_valid_path(strict_path()),
        INVALID_STATUS: null_to_false(is_valid_status()),
        INVALID_TIME: null_to_false(is_valid_response_time()),
    }


def is_valid_record(strict_octets: bool = False) -> Column:
    """Check whether the record passes all four rules."""
    return reduce(and_, rule_checks(strict_octets).values())


def validation_errors(strict_octets: bool = False) -> Column:
    """The record's error messages, such as `Invalid status: 999`; empty for a valid record."""
    values = {
        INVALID_STATUS: col("status").cast("string"),
        INVALID_TIME: plain_decimal("response_time"),
    }

    def format_error(kind: str) -> Column:
        if kind not in values:
            return lit(kind)
        return concat(lit(f"{kind}: "), coalesce(values[kind], lit("null")))

    checks = rule_checks(strict_octets)
    return array_compact(
        array(*[when(~checks[kind], format_error(kind)) for kind in ERROR_KINDS])
    )


def has_error(kind: str, errors: ColumnOrName = "errors") -> Column:
    """Check whether a `validation_errors` array contains an error of the given type."""
    return exists(errors, lambda error: error.startswith(kind))
