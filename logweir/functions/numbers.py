"""Arithmetic and number formatting helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    isnan,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity; exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return coalesce(finite_or_null(value), lit(0.0))


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest decimal with no exponent: 100, -0.5, 12500000, NaN, -inf."""
    abs_value = F.abs(value)
    # Transform a one-element array so the function's argument is evaluated only once.
    digits = get(
        transform(
            array(_format_shortest_scientific(abs_value)), _scientific_to_decimal
        ),
        0,
    )
    unsigned = (
        when(isnan(abs_value), "NaN")
        .when(abs_value == float("inf"), "inf")
        .otherwise(digits)
    )
    return concat(when(as_column(value) < 0, "-").otherwise(""), unsigned)


def _format_shortest_scientific(abs_value: Column) -> Column:
    # A plain cast adds unnecessary digits to some doubles, e.g. 2e23 becomes 1.9999999999999998E23.
    candidates = [
        format_string(f"%.{precision}e", abs_value) for precision in (0, 14, 15, 16)
    ]
    return coalesce(
        *[when(text.try_cast("double") == abs_value, text) for text in candidates]
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    point_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(length(digits) <= point_pos, rpad(digits, point_pos, "0"))
        .otherwise(
            concat(left(digits, point_pos), lit("."), substr(digits, point_pos + 1))
        )
    )
