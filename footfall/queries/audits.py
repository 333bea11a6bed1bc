"""Audit queries for dropped records, batch/streaming reconciliation and report accuracy."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audits, reconciliation, service
from footfall.metrics import lateness
from footfall.operators.requests import parse_requests
from footfall.operators.screening import accepted
from footfall.queries import inputs
from footfall.sources.dataset import read_table


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per log file that pass the streaming cleaning rules, and the rest by rejection reason."""
    return audits.summarize_log_quality(read_table(spark, data_dir, "access_lines"))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw topic's received, cleaned and published messages per format."""
    return audits.summarize_message_quality(read_table(spark, data_dir, "raw_messages"))


def batch_stream_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count mismatches between the batch and streaming cleaning rules on the same server logs."""
    return reconciliation.compare_cleaning_rules(
        inputs.read_web_server_lines(spark, data_dir)
    )


def stored_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose stored reports are missing, duplicated or inconsistent with the detail table."""
    return audits.detect_report_drift(
        read_table(spark, data_dir, "stored_reports"), inputs.detail(spark, data_dir)
    )


def disorder_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that would be late and those that would be dropped under each of several watermark delays."""
    return lateness.disorder_tradeoff(read_table(spark, data_dir, "visit_events"))


def service_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly errors and response times for each endpoint and each backend server."""
    return service.service_health(
        accepted(parse_requests(read_table(spark, data_dir, "access_lines")))
    )
