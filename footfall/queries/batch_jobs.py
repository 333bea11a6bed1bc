"""Queries that run the batch jobs on a dataset. Jobs that update an existing table operate on a copy of it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall import schemas
from footfall.operators import screening
from footfall.operators.keys import LOADED
from footfall.plans import derived_tables, loading, reporting
from footfall.plans.loading import DetailTarget, RejectPolicy
from footfall.queries import inputs
from footfall.sources.dataset import read_table
from footfall.sources.day_tables import (
    read_day_partitions,
    read_detail,
    write_day_partitions,
)
from footfall.sources.report_stores import FolderReportStore
from footfall.workspace import materialize, make_scratch_folder

log = logging.getLogger(__name__)


def format_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first batch stage and return the time, referer, bytes and IP address of each line written."""
    lines = inputs.read_web_server_lines(spark, data_dir)
    parsed = materialize(screening.parse_access_lines(lines).drop("line"), "screened")
    log.info(
        "%s",
        loading.write_formatted_lines(
            parsed, f"{make_scratch_folder(spark, 'format')}/formatted"
        ),
    )
    return screening.accepted(parsed)


def detail_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second batch stage, also writing a CSV copy and rejected lines, and return the detail table."""
    folder = make_scratch_folder(spark, "load")
    target = DetailTarget(f"{folder}/detail", csv_folder=f"{folder}/detail_csv")
    lines = read_table(spark, data_dir, "formatted_lines")
    ip_ranges = inputs.ip_ranges(spark, data_dir)
    log.info(
        "%s",
        loading.load_detail(
            lines, ip_ranges, target, rejects=RejectPolicy(f"{folder}/rejected")
        ),
    )
    return read_detail(spark, target.folder)


def batch_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both batch stages on the web server logs in a single pass and return the detail table."""
    target = DetailTarget(f"{make_scratch_folder(spark, 'etl')}/detail")
    lines = inputs.read_web_server_lines(spark, data_dir)
    log.info(
        "%s", loading.load_access_logs(lines, inputs.ip_ranges(spark, data_dir), target)
    )
    return read_detail(spark, target.folder)


def reload_detail_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load formatted lines into the existing detail table, overwriting their partitions, and return the full table."""
    target = DetailTarget(f"{make_scratch_folder(spark, 'reload')}/detail")
    write_day_partitions(inputs.detail(spark, data_dir), target.folder)
    lines = read_table(spark, data_dir, "formatted_lines")
    log.info(
        "%s", loading.load_detail(lines, inputs.ip_ranges(spark, data_dir), target)
    )
    return read_detail(spark, target.folder)


def restore_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a detail table from the CSV export, quarantining malformed lines, and return the table."""
    folder = make_scratch_folder(spark, "restore")
    target = DetailTarget(f"{folder}/detail")
    lines = read_table(spark, data_dir, "detail_csv_lines")
    log.info(
        "%s", loading.restore_detail(lines, target, RejectPolicy(f"{folder}/rejected"))
    )
    return read_detail(spark, target.folder)


def daily_reports_job(
    spark: SparkSession, data_dir: str, day: str = "20240310"
) -> DataFrame:
    """Recompute and overwrite the six reports for one day and return the union of all report tables."""
    store = _copy_report_store(spark, data_dir)
    reporting.refresh_reports(inputs.detail(spark, data_dir), store, [day])
    return store.read()


def backfill_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the six reports for every day in the detail table and return all report tables."""
    store = _copy_report_store(spark, data_dir)
    reporting.refresh_reports(inputs.detail(spark, data_dir), store)
    return store.read()


def nightly_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the web server logs and return all report tables."""
    store = _copy_report_store(spark, data_dir)
    target = DetailTarget(f"{make_scratch_folder(spark, 'nightly')}/detail")
    lines = inputs.read_web_server_lines(spark, data_dir)
    log.info(
        "%s",
        reporting.run_nightly(lines, inputs.ip_ranges(spark, data_dir), target, store),
    )
    return store.read()


def refresh_detail_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail table with refreshed region lookups and return its rows with a ``changed`` flag."""
    folder = f"{make_scratch_folder(spark, 'regions')}/detail"
    detail = inputs.detail(spark, data_dir)
    ip_ranges = inputs.ip_ranges(spark, data_dir)
    log.info(
        "%d rows changed region",
        derived_tables.write_refreshed_regions(detail, ip_ranges, folder),
    )
    return read_day_partitions(spark, folder, schemas.REFRESHED_DETAIL)


def mask_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the detail table with IP addresses masked and URL parameters removed."""
    folder = f"{make_scratch_folder(spark, 'masked')}/detail"
    derived_tables.write_masked_detail(inputs.detail(spark, data_dir), folder)
    return read_detail(spark, folder)


def content_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a rollup of views, visitors and bytes per item by minute, hour and day."""
    folder = f"{make_scratch_folder(spark, 'rollup')}/summary"
    derived_tables.write_content_rollup(inputs.detail(spark, data_dir), folder)
    return derived_tables.read_content_rollup(spark, folder).drop("log_day")


def request_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all server logs in full, quarantining malformed lines, and return the request table."""
    folder = make_scratch_folder(spark, "requests")
    lines = read_table(spark, data_dir, "access_lines")
    log.info(
        "%s",
        loading.load_requests(
            lines, f"{folder}/requests", rejects=RejectPolicy(f"{folder}/rejected")
        ),
    )
    return read_day_partitions(spark, f"{folder}/requests", schemas.REQUESTS)


def visitor_profile_job(
    spark: SparkSession, data_dir: str, first_new_day: str = "20240310"
) -> DataFrame:
    """Build visitor profiles from historical days, incrementally merge the new days and return the stored profiles."""
    folder = make_scratch_folder(spark, "profiles")
    detail = inputs.detail(spark, data_dir)
    for day_filter in (col("log_day") < first_new_day, col("log_day") >= first_new_day):
        derived_tables.merge_into_profiles(detail.filter(day_filter), folder)
    return derived_tables.read_profiles(spark, folder)


def keyed_tables_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored reports into empty keyed tables and return the loaded and quarantined rows with their outcome."""
    folder = make_scratch_folder(spark, "keyed")
    store = FolderReportStore(spark, f"{folder}/reports")
    quarantine_folder = f"{folder}/set_aside"
    log.info(
        "%s",
        reporting.load_reports(
            read_table(spark, data_dir, "stored_reports"), store, quarantine_folder
        ),
    )
    quarantined_reports = spark.read.schema(schemas.VALIDATED_REPORTS).parquet(
        quarantine_folder
    )
    return (
        store.read().withColumn("outcome", lit(LOADED)).unionByName(quarantined_reports)
    )


def _copy_report_store(spark: SparkSession, data_dir: str) -> FolderReportStore:
    store = FolderReportStore(spark, f"{make_scratch_folder(spark, 'reports')}/reports")
    store.load(read_table(spark, data_dir, "stored_reports"))
    return store
