"""Helpers for splitting, trimming and casting string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    rtrim,
    split,
    substring_index,
    when,
)

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def trim_spaces_and_controls(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters (up to U+0020).

    Trimming scans the whole string, so it is skipped when neither the first nor the last byte needs trimming.
    """
    is_padded = (text < "!") | (text.cast("binary").substr(-1, 1) < lit(b"!"))
    return when(is_padded, btrim(text, lit(_SPACE_AND_CONTROLS))).otherwise(text)


def split_leading_fields(text: Column, separator: str, num_fields: int) -> Column:
    """Split off the first ``num_fields`` fields on a single-character separator, leaving any remainder unsplit.

    Trailing empty fields are dropped; other empty fields are preserved.
    """
    trimmed = rtrim(text) if separator == " " else rtrim(text, lit(separator))
    return split(trimmed, "\\" + separator, num_fields + 1)


def to_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null on overflow or any other input."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def long_or_zero(text: Column) -> Column:
    """Parse with :func:`to_long`, defaulting to 0 for null or invalid input."""
    return coalesce(to_long(text), lit(0))


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def strip_query_and_fragment(url: Column) -> Column:
    """Truncate ``url`` before its first ``?`` or ``#``."""
    return substring_index(substring_index(url, "?", 1), "#", 1)
