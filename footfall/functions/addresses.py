"""Predicates and conversions for visitor IP addresses and the region records they map to."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    size,
    split,
    substring_index,
    when,
)

from footfall.functions.text import split_leading_fields
from footfall.settings import UNKNOWN_REGION

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"

# IP addresses not counted as visitors: empty, loopback, unspecified and the three private ranges.
_INTERNAL_ADDRESSES = ("", "127.0.0.1", "0.0.0.0")
_PRIVATE_NETWORKS = r"^(?:10|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."

# Fields of a pipe-delimited region record. A missing field is "0" or empty.
REGION_FIELDS = ("country", "area", "province", "city", "provider")


def is_ipv4(ip: Column) -> Column:
    """Check whether ``ip`` is four octets of one to three digits, each at most 255. Leading zeros are allowed."""
    return ip.rlike(_IPV4)


def is_internal(ip: Column) -> Column:
    """Check whether ``ip`` is missing or private. The string is not normalized, so ``010.1.1.1`` does not match."""
    return ip.isNull() | ip.isin(*_INTERNAL_ADDRESSES) | ip.rlike(_PRIVATE_NETWORKS)


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to its 32-bit value, parsing octets as decimal; null if invalid."""
    octets = split(when(is_ipv4(ip), ip), r"\.").cast("array<long>")
    return ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]


def mask_ip(ip: Column) -> Column:
    """Zero the last octet of an IPv4 address. Any other string becomes empty; null stays null."""
    return when(is_ipv4(ip), concat(substring_index(ip, ".", 3), lit(".0"))).when(
        ip.isNotNull(), ""
    )


def region_field(region: Column, field_name: str) -> Column:
    """Extract one of :data:`REGION_FIELDS` from a region record; null if missing."""
    value = get(split(region, r"\|"), REGION_FIELDS.index(field_name))
    return when(~value.isin("", "0"), value)


def region_label(region: Column) -> Column:
    """Return the province, falling back to the city, then the raw country; null if there are fewer than four fields."""
    fields = split_leading_fields(region, "|", 4)
    label = coalesce(
        region_field(region, "province"), region_field(region, "city"), fields[0]
    )
    return when(size(fields) >= 4, label)


def or_unknown(region_name: Column) -> Column:
    """Replace a null ``region_name`` with the unknown-region label."""
    return coalesce(region_name, lit(UNKNOWN_REGION))
