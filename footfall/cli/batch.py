"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall import schemas
from footfall.cli import options
from footfall.cli.options import CommandRegistry, optional, required
from footfall.plans import derived_tables, live, loading, reporting
from footfall.sources.day_tables import read_detail
from footfall.sources.history_tables import DatabaseHistory, get_history_table_name
from footfall.sources.ip_ranges import read_ip_ranges
from footfall.sources.text import read_day_lines, read_file_lines, read_lines
from footfall.streaming.metrics import metric_schema

COMMANDS = CommandRegistry()

_LOG_OPTIONS = (
    required("--input", "server logs: a file, folder or glob"),
    *options.SITE,
    options.BLOCKED_IPS,
)
_LOAD_OPTIONS = (options.IP_RANGES, *options.DETAIL_TARGET, *options.REJECTS)
_RANKING_OPTIONS = (options.REPORTS, options.TOP, options.TOP_PER_REGION)
_DERIVED_TABLE_OPTIONS = (
    *options.DETAIL_SOURCE,
    required("--output", "folder of the table to write"),
)


@COMMANDS.add(
    *_LOG_OPTIONS, required("--output", "folder to replace"), *options.REJECTS
)
def format_logs(spark: SparkSession, args: Namespace) -> None:
    """Convert server logs to TSV with time, referer, bytes and IP address fields."""
    lines = read_lines(spark, args.input)
    print(
        loading.format_logs(
            lines, args.output, options.site(args), options.build_reject_policy(args)
        )
    )


@COMMANDS.add(
    required("--input", "the output of format-logs"), *options.SITE, *_LOAD_OPTIONS
)
def load_detail(spark: SparkSession, args: Namespace) -> None:
    """Load TSV lines into the detail table, overwriting the affected day partitions."""
    counts = loading.load_detail(
        read_lines(spark, args.input),
        read_ip_ranges(spark, args.ip_ranges),
        options.build_detail_target(args),
        options.site(args),
        options.build_reject_policy(args),
    )
    print(counts)


@COMMANDS.add(
    *_LOG_OPTIONS,
    *_LOAD_OPTIONS,
    optional("--formatted-copy", "also write the tab-separated lines to this folder"),
)
def load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load server logs into the detail table in one run."""
    counts = loading.load_access_logs(
        read_lines(spark, args.input),
        read_ip_ranges(spark, args.ip_ranges),
        options.build_detail_target(args),
        options.site(args),
        options.build_reject_policy(args),
        args.formatted_copy,
    )
    print(counts)


@COMMANDS.add(
    *_LOG_OPTIONS,
    options.IP_RANGES,
    options.DETAIL,
    required("--day", "the day, as yyyyMMdd"),
)
def close_day(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a day's streamed visits from its server logs and close the partition to streaming writes."""
    lines = read_lines(spark, args.input)
    ip_ranges = read_ip_ranges(spark, args.ip_ranges)
    print(
        loading.close_day(lines, ip_ranges, args.detail, args.day, options.site(args))
    )


@COMMANDS.add(
    options.log_folders_option("--input"),
    options.REQUESTS,
    options.TIME_ZONE,
    *options.REJECTS,
)
def load_requests(spark: SparkSession, args: Namespace) -> None:
    """Load nginx and tomcat logs with their paths, statuses, clients and response times."""
    lines = read_file_lines(spark, dict(args.input))
    print(
        loading.load_requests(
            lines, args.requests, options.site(args), options.build_reject_policy(args)
        )
    )


@COMMANDS.add(
    required("--input", "a CSV copy, one folder per day"),
    *options.DETAIL_TARGET,
    *options.REJECTS,
)
def restore_detail(spark: SparkSession, args: Namespace) -> None:
    """Restore the detail table from a CSV export."""
    lines = read_day_lines(spark, args.input)
    print(
        loading.restore_detail(
            lines, options.build_detail_target(args), options.build_reject_policy(args)
        )
    )


@COMMANDS.add(
    options.DETAIL,
    options.DETAIL_FORMAT,
    required("--days", "the days, as yyyyMMdd", nargs="+"),
    *_RANKING_OPTIONS,
)
def daily_reports(spark: SparkSession, args: Namespace) -> None:
    """Recompute and overwrite the six top-N reports for the given days."""
    store = options.open_report_store(spark, args.reports)
    reporting.refresh_reports(
        options.detail(spark, args), store, args.days, args.top, args.top_per_region
    )


@COMMANDS.add(options.DETAIL, options.DETAIL_FORMAT, *_RANKING_OPTIONS)
def backfill_reports(spark: SparkSession, args: Namespace) -> None:
    """Recompute the six top-N reports for every day in the detail table."""
    detail = read_detail(spark, args.detail, file_format=args.format)
    store = options.open_report_store(spark, args.reports)
    reporting.refresh_reports(detail, store, None, args.top, args.top_per_region)


@COMMANDS.add(
    required("--input", "a Parquet table of stacked report rows"),
    options.REPORTS,
    required("--rejects", "set rows that do not fit aside in this folder"),
)
def load_reports(spark: SparkSession, args: Namespace) -> None:
    """Load existing rows into the report tables by key. For a database, also create the indexed history tables."""
    if (database := options.database(spark, args.reports)) is not None:
        for output in live.build_serving_outputs():
            DatabaseHistory(database, get_history_table_name(output.name)).create(
                metric_schema(spark, output.metric)
            )
    report_rows = spark.read.schema(schemas.REPORTS).parquet(args.input)
    print(
        reporting.load_reports(
            report_rows, options.open_report_store(spark, args.reports), args.rejects
        )
    )


@COMMANDS.add(*_LOG_OPTIONS, *_LOAD_OPTIONS, *_RANKING_OPTIONS)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load server logs and refresh the reports for the affected days."""
    counts = reporting.run_nightly(
        read_lines(spark, args.input),
        read_ip_ranges(spark, args.ip_ranges),
        options.build_detail_target(args),
        options.open_report_store(spark, args.reports),
        options.site(args),
        options.build_reject_policy(args),
        args.top,
        args.top_per_region,
    )
    print(counts)


@COMMANDS.add(*_DERIVED_TABLE_OPTIONS, options.IP_RANGES)
def refresh_regions(spark: SparkSession, args: Namespace) -> None:
    """Rerun the region lookup on the detail table and write the result, optionally in place."""
    detail = options.detail(spark, args)
    ip_ranges = read_ip_ranges(spark, args.ip_ranges)
    print(
        derived_tables.write_refreshed_regions(detail, ip_ranges, args.output),
        "rows changed region",
    )


@COMMANDS.add(*_DERIVED_TABLE_OPTIONS)
def mask_detail(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the detail table with IP addresses masked and URL parameters removed."""
    print(derived_tables.write_masked_detail(options.detail(spark, args), args.output))


@COMMANDS.add(*_DERIVED_TABLE_OPTIONS)
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Write views, visitors and bytes per item by minute, hour and day."""
    print(derived_tables.write_content_rollup(options.detail(spark, args), args.output))


@COMMANDS.add(*_DERIVED_TABLE_OPTIONS)
def sketch_regions(spark: SparkSession, args: Namespace) -> None:
    """Write one mergeable visitor sketch per day and region."""
    print(
        derived_tables.write_region_summaries(options.detail(spark, args), args.output)
    )


@COMMANDS.add(*_DERIVED_TABLE_OPTIONS)
def profile_visitors(spark: SparkSession, args: Namespace) -> None:
    """Merge day partitions of the detail table into one profile per visitor."""
    print(derived_tables.merge_into_profiles(options.detail(spark, args), args.output))
