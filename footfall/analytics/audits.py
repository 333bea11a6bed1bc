"""Data quality audits for raw log lines and messages, and drift detection for stored reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from footfall import schemas
from footfall.functions.addresses import is_ipv4
from footfall.functions.layouts import ServerLine
from footfall.operators import cleaning, quality
from footfall.operators.reports import daily_reports, is_report_key_column
from footfall.settings import DEFAULT_SITE, Site


def summarize_log_quality(file_lines: DataFrame) -> DataFrame:
    """Return the line count and first line number per ``log_file`` and streaming validation outcome."""
    line = ServerLine(col("_tokens"))
    parsed = file_lines.withColumn("_tokens", ServerLine.split(col("line")))
    parsed = parsed.withColumns(
        {"ip": line.ip, "time_ms": line.time_ms, "url": line.url}
    )
    outcome = (
        when(~line.is_complete, "short")
        .when(~quality.is_external(), "internal_ip")
        .when(~quality.has_time(), "bad_time")
        .when(~quality.has_referer(), "no_referer")
        .when(~is_ipv4(col("ip")), "invalid_ip")
        .otherwise(quality.OK)
    )
    by_outcome = parsed.groupBy("log_file", outcome.alias("outcome"))
    return by_outcome.agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def summarize_message_quality(
    messages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the ``received``, ``cleaned`` and ``published`` messages per format.

    The cleaning job silently drops invalid messages, so use these counts to detect a broken producer.
    """
    parsed = cleaning.read_mixed_messages(messages, site, keep_all=True)
    return parsed.groupBy(col("source_format").alias("msg_format")).agg(
        count("*").alias("received"),
        count_if("is_kept").alias("cleaned"),
        count_if(col("is_kept") & (quality.verdict() == quality.OK)).alias("published"),
    )


def detect_report_drift(stored_reports: DataFrame, detail: DataFrame) -> DataFrame:
    """Compare ``stored_reports`` with the reports recomputed from ``detail``, per report and day.

    ``verdict`` is the first match of: ``doubled`` if a stored key is duplicated, ``missing`` if no rows are stored,
    ``unbacked`` if ``detail`` has no rows for the day, ``stale`` if the rows differ, otherwise ``ok``. A backfill
    repairs every day present in ``detail``.
    """
    expected = daily_reports(detail).withColumn("is_stored", lit(False))
    row_counts = (
        stored_reports.withColumn("is_stored", lit(True))
        .unionByName(expected)
        .groupBy(schemas.REPORTS.names)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("expected"),
        )
    )
    key_cols = (
        when(is_report_key_column(name), col(name)) for name in ("cms_id", "city", "ip")
    )
    key_counts = row_counts.groupBy("report", "log_day", *key_cols).agg(
        F.sum("stored").alias("stored"),
        F.sum("expected").alias("expected"),
        F.sum(least("stored", "expected")).alias("matching"),
    )
    total_aggs = [
        F.sum(name).alias(f"{name}_rows") for name in ("stored", "expected", "matching")
    ]
    daily = key_counts.groupBy("report", "log_day").agg(
        *total_aggs, F.max("stored").alias("most_copies")
    )
    detail_days = detail.select("log_day", lit(True).alias("is_backed")).distinct()
    status = (
        when(col("most_copies") > 1, "doubled")
        .when(col("stored_rows") == 0, "missing")
        .when(isnull("is_backed"), "unbacked")
        .when(col("matching_rows") < greatest("stored_rows", "expected_rows"), "stale")
        .otherwise("ok")
    )
    count_cols = ["stored_rows", "expected_rows", "matching_rows"]
    return daily.join(detail_days, "log_day", "left").select(
        "report", "log_day", *count_cols, status.alias("verdict")
    )
