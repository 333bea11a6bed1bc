"""Helpers for extracting the site path, item ID and host from a URL."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    regexp_extract,
    substr,
    translate,
    when,
)

from footfall.functions.text import split_leading_fields, long_or_zero

# Sections where the entire second path segment is the item ID.
_WHOLE_SEGMENT_ID_TYPES = ("video", "code", "learn")


def extract_site_path(url: Column, prefix: str) -> Column:
    """Extract the leading path segments after the first occurrence of ``prefix`` in ``url``; null if not found."""
    path = substr(url, instr(url, prefix) + len(prefix))
    return when(url.contains(prefix), split_leading_fields(path, "/", 2))


def extract_item_id(section: Column, segment: Column) -> Column:
    """Extract the item ID from a site section's path segment: 0 if there is none, null if an article ID overflows.

    Article URLs may have text after the ID, so only the segment's leading digits are parsed.
    """
    digits = regexp_extract(segment, "^[0-9]*", 0)
    return (
        when(segment.isNull(), 0)
        .when(section.isin(*_WHOLE_SEGMENT_ID_TYPES), long_or_zero(segment))
        .when(section == "article", concat(lit("0"), digits).try_cast("long"))
        .otherwise(0)
    )


def extract_url_host(url: Column) -> Column:
    """Extract the host of an HTTP(S) URL and lowercase its ASCII letters; empty string for any other input."""
    host = regexp_extract(url, "^(?i:https?)://([^/?#:]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )
