"""Parsing and validation of text lines for the batch pipeline.

Each ``parse_*`` function returns every input line with its parsed fields and an ``outcome``, so that a job can
write the accepted lines, quarantine the rejected ones and count all outcomes in one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from footfall import schemas
from footfall.functions.layouts import ServerLine, TabLine
from footfall.functions.text import to_long
from footfall.functions.times import format_local_time
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.content import classify_strict
from footfall.settings import DEFAULT_SITE, Site

ACCEPTED = "accepted"
DROPPED = "dropped"  # well-formed, but filtered out as noise
REJECTED = "rejected"  # malformed

_EXPORT_COLUMNS = [name for name in schemas.DETAIL.names if name != "log_day"]
_EXPORT_FIELD_PATTERN = '(?:"[^"]*+"|[^",]*+)'
_EXPORT_LINE_PATTERN = rf"^{_EXPORT_FIELD_PATTERN}(?:,{_EXPORT_FIELD_PATTERN}){{{len(_EXPORT_COLUMNS) - 1}}}\z"


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed fields of the accepted lines."""
    return parsed.filter(col("outcome") == ACCEPTED).drop("line", "outcome")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw text of the rejected lines."""
    return parsed.filter(col("outcome") == REJECTED).select("line")


def mark_dropped_unless(parsed: DataFrame, condition: Column) -> DataFrame:
    """Mark accepted lines as dropped where ``condition`` is false."""
    outcome = col("outcome")
    return parsed.withColumn(
        "outcome", when((outcome == ACCEPTED) & ~condition, DROPPED).otherwise(outcome)
    )


def is_noise(site: Site = DEFAULT_SITE) -> Column:
    """Return whether a request comes from a blocked IP or has no referer. Other private IPs are kept."""
    return col("ip").isin(*site.blocked_ips) | (col("url") == "-")


def parse_access_lines(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """First stage: extract the local time, referer, bytes and IP from server log lines, all as strings.

    A line truncated before its referer is rejected. An unparseable timestamp defaults to the epoch, so that the
    request is still counted, under a separate day.
    """
    line = ServerLine(col("_tokens"))
    parsed = (
        lines.select("line", ServerLine.split(col("line")).alias("_tokens"))
        .withColumns({"url": line.url, "traffic": line.traffic_text, "ip": line.ip})
        .withColumn("_time_ms", coalesce(line.time_ms, lit(0)))
        .withColumn("log_time", format_local_time(col("_time_ms"), site.time_zone))
    )
    outcome = (
        when(~line.is_complete, REJECTED)
        .when(is_noise(site), DROPPED)
        .otherwise(ACCEPTED)
    )
    return with_columns_no_pushdown(parsed, outcome=outcome).select(
        "line", *schemas.FORMATTED.names, "outcome"
    )


def parse_formatted_lines(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Second stage: parse tab-separated lines into typed columns and add their content item and day.

    A line is rejected if a field is missing, its byte count is not an integer, its article id is too large or
    its timestamp is too short to contain a date. The timestamp is not otherwise validated.
    """
    return _parse_typed_fields(
        lines.select("line", lit(ACCEPTED).alias("outcome")), col("line"), site
    )


def parse_both_stages(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Run both stages in one scan, with the same result as writing the first stage's output and reading it back."""
    return _parse_typed_fields(parse_access_lines(lines, site), TabLine.render(), site)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse a CSV export of the detail table into typed columns. ``lines`` includes the partition's ``log_day``.

    A double-quoted field may contain commas. A line is rejected if it has any other quote, the wrong
    number of fields or an invalid number, which also removes header and blank lines.
    """
    line = col("line")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_EXPORT_FIELD_PATTERN}),")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_EXPORT_LINE_PATTERN), quoted_fields
    )
    columns = {
        name: replace(get("_fields", i), lit('"'))
        for i, name in enumerate(_EXPORT_COLUMNS)
    }
    typed = (
        lines.withColumn("_fields", fields)
        .withColumns(columns)
        .withColumns(
            {"cms_id": to_long(col("cms_id")), "traffic": to_long(col("traffic"))}
        )
    )
    is_valid = (
        (size("_fields") == len(_EXPORT_COLUMNS))
        & isnotnull("cms_id")
        & isnotnull("traffic")
    )
    parsed = with_columns_no_pushdown(
        typed, outcome=when(is_valid, ACCEPTED).otherwise(REJECTED)
    )
    return parsed.select("line", *schemas.DETAIL.names, "outcome")


def _parse_typed_fields(lines: DataFrame, text: Column, site: Site) -> DataFrame:
    """Parse ``text`` as a tab-separated line for the rows accepted so far; other rows keep their outcome."""
    line = TabLine(col("_fields"))
    is_accepted = col("outcome") == ACCEPTED
    typed = lines.select(
        "line", "outcome", when(is_accepted, TabLine.split(text)).alias("_fields")
    ).withColumns(
        {
            "url": line.url,
            "traffic": to_long(line.traffic_text),
            "ip": line.ip,
            "log_time": line.time_text,
            "log_day": replace(substring(line.time_text, 1, 10), lit("-")),
        }
    )
    is_valid = (
        line.is_complete
        & (length("log_time") >= 10)
        & isnotnull("traffic")
        & isnotnull("cms_id")
    )
    outcome = (
        when(~is_accepted, col("outcome")).when(is_valid, ACCEPTED).otherwise(REJECTED)
    )
    return with_columns_no_pushdown(classify_strict(typed, site), outcome=outcome).drop(
        "_fields"
    )
