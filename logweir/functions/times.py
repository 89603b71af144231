"""Timestamp bucketing and parsing. Always uses UTC, regardless of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    replace,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column
from logweir.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# Epoch-second bounds for years 0001-9999. 0001-01-01 is a Monday.
MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_RFC_3339 = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"


def to_time_slot(time: ColumnOrName, seconds: int) -> Column:
    """Return the timestamp's slot index, counting slots of length `seconds` from the epoch."""
    return floor_div(unix_micros(time), seconds * MICROS_PER_SECOND)


def slot_start(slot: Column, seconds: int) -> Column:
    """Return the start timestamp of a time slot."""
    return timestamp_seconds(slot * seconds)


def floor_time(time: ColumnOrName, seconds: int | Column, origin: int = 0) -> Column:
    """Floor a timestamp to the start of its tumbling window, aligned to epoch second `origin`."""
    micros = unix_micros(time)
    since_origin = micros - origin * MICROS_PER_SECOND if origin else micros
    window_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(micros - pmod(since_origin, window_micros))


def add_seconds(time: ColumnOrName, seconds: int | Column) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_time_slot(time, DAY).cast("int"))


def from_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds; return null for invalid input."""
    # Avoid `upper`: its first call in a JVM takes seconds to load the Unicode tables.
    for letter in "tz":
        text = replace(text, lit(letter), lit(letter.upper()))
    full_match, local_time, offset = (
        regexp_extract(text, _RFC_3339, group) for group in range(3)
    )
    # Spark's parser rejects offsets beyond 18 hours, so subtract those manually.
    local_as_utc = try_to_timestamp(concat(local_time, lit("Z")))
    epoch_seconds = local_as_utc.cast("decimal(18,6)") - _utc_offset_seconds(offset)
    return coalesce(try_to_timestamp(full_match), timestamp_seconds(epoch_seconds))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp, floored to microseconds.

    Return null outside years 0001-9999.
    """
    floored = floor(seconds, lit(6)).try_cast("decimal(18,6)")
    return when(
        (floored >= MIN_EPOCH_SECONDS) & (floored < _MAX_EPOCH_SECONDS + 1),
        timestamp_seconds(floored),
    )


def time_id_sort_key(time: ColumnOrName, identifier: ColumnOrName) -> Column:
    """Build a numeric sort key that orders by timestamp, then by 64-bit id.

    Spark can use hash aggregation for a numeric `min`, but needs sort aggregation for structs.
    """
    micros = unix_micros(time).cast("decimal(19,0)")
    return micros * lit(Decimal(2**64)).cast("decimal(20,0)") + as_column(identifier)


def _utc_offset_seconds(offset: Column) -> Column:
    return offset.try_cast("interval hour to minute").cast("bigint") * MINUTE
