"""Validation and masking of client IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from logweir.functions.columns import ColumnOrName, as_column, null_to_false

UNKNOWN_NETWORK = "0.0.0.0"

_DIGIT_GROUP = r"\p{Nd}{1,3}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def has_address_shape(address: ColumnOrName = "remote_addr") -> Column:
    """Check for four dot-separated groups of one to three Unicode digits."""
    return _matches_dotted_quad(_DIGIT_GROUP, address)


def has_valid_octets(address: ColumnOrName = "remote_addr") -> Column:
    """Check for four dot-separated ASCII octets (0-255); leading zeros are allowed."""
    return _matches_dotted_quad(_OCTET, address)


def mask_address(address: ColumnOrName = "remote_addr") -> Column:
    """Mask a four-part address to its /16 network `a.b.0.0`; anything else becomes `0.0.0.0`."""
    first_two, first_three, first_four = (
        substring_index(address, ".", n) for n in (2, 3, 4)
    )
    has_four_parts = (first_four == as_column(address)) & (
        first_three != as_column(address)
    )
    return when(has_four_parts, concat(first_two, lit(".0.0"))).otherwise(
        UNKNOWN_NETWORK
    )


def _matches_dotted_quad(octet: str, address: ColumnOrName) -> Column:
    return null_to_false(
        as_column(address).rlike(rf"\A{octet}\.{octet}\.{octet}\.{octet}\z")
    )
