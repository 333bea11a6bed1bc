"""Data quality rules for visits in the streaming pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    unix_millis,
    when,
)

from footfall.functions.addresses import is_internal, is_ipv4
from footfall.functions.text import is_non_empty
from footfall.functions.times import SECOND_MS

OK = "ok"

# Site sections allowed by the optional type check.
KNOWN_SECTIONS = ("video", "code", "learn", "article", "course", "ceping")


def has_referer() -> Column:
    """Return whether ``url`` contains a referer; servers log ``-`` when there is none."""
    return is_non_empty(col("url")) & (col("url") != "-")


def has_time() -> Column:
    """Return whether ``time_ms`` is non-null and after the epoch."""
    return col("time_ms").isNotNull() & (col("time_ms") > 0)


def is_ahead(max_lead_seconds: int) -> Column:
    """Return whether ``time_ms`` is more than ``max_lead_seconds`` after ``arrived_at`` (the current time if null)."""
    arrival_ms = unix_millis(coalesce("arrived_at", current_timestamp()))
    return col("time_ms") > arrival_ms + max_lead_seconds * SECOND_MS


def is_external() -> Column:
    """Return whether ``ip`` is present and outside the private networks."""
    return ~is_internal(col("ip"))


def is_valid_visit() -> Column:
    """Return whether a row has a referer, a timestamp and an external IP. The IP may still be malformed."""
    return has_referer() & has_time() & is_external()


def is_content() -> Column:
    """Return whether a row refers to a content item."""
    return (col("cms_id") > 0) & is_non_empty(col("cms_type"))


def is_identified() -> Column:
    """Return whether a row identifies a visitor, i.e. has a non-empty IP."""
    return is_non_empty(col("ip"))


def verdict(check_type: bool = False, check_id: bool = False) -> Column:
    """Return ``ok``, or the first failure reason that prevents a visit from being published."""
    return (
        when(~has_referer(), "bad_url")
        .when(~has_time(), "bad_time")
        .when(~is_external(), "internal_ip")
        .when(~is_ipv4(col("ip")), "invalid_ip")
        .otherwise(content_verdict(check_type, check_id))
    )


def content_verdict(check_type: bool = True, check_id: bool = True) -> Column:
    """Return the verdict of only the optional content type and id checks."""
    bad_type = isnull("cms_type") | ~col("cms_type").isin(*KNOWN_SECTIONS)
    bad_id = isnull("cms_id") | (col("cms_id") <= 0)
    return (
        when(lit(check_type) & bad_type, "bad_type")
        .when(lit(check_id) & bad_id, "bad_id")
        .otherwise(OK)
    )


def filter_accepted_visits(
    visits: DataFrame, check_type: bool = False, check_id: bool = False
) -> DataFrame:
    """Return the visits that pass the quality checks."""
    return visits.filter(verdict(check_type, check_id) == OK)


def with_quality_verdict(
    visits: DataFrame, check_type: bool = False, check_id: bool = False
) -> DataFrame:
    """Add each visit's ``verdict`` and a ``gate`` column set to ``passed`` or ``failed``."""
    validated = visits.withColumn("verdict", verdict(check_type, check_id))
    return validated.withColumn(
        "gate", when(col("verdict") == OK, "passed").otherwise("failed")
    )
