"""Batch jobs that keep the six daily report tables up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from footfall.operators.keys import LOADED, validate_reports
from footfall.operators.reports import TOP_N, TOP_N_PER_REGION, daily_reports
from footfall.plans.loading import (
    COUNT_REJECTS,
    DetailTarget,
    LoadCounts,
    RejectPolicy,
    load_access_logs,
)
from footfall.settings import DEFAULT_SITE, Site
from footfall.sources import files
from footfall.sources.day_tables import read_detail
from footfall.sources.report_stores import ReportStore
from footfall.workspace import cached


def refresh_reports(
    detail: DataFrame,
    store: ReportStore,
    days: Sequence[str] | None = None,
    n: int = TOP_N,
    n_per_region: int = TOP_N_PER_REGION,
) -> None:
    """Recompute and overwrite the reports for ``days``, defaulting to every day in ``detail``.

    Only those days are read. A specified day with no requests is left with no report rows.
    """
    if days is None:
        days_df = detail.select("log_day")
    else:
        days_df = _create_days_df(detail.sparkSession, days)
        detail = detail.filter(col("log_day").isin(*days))
    store.replace_days(daily_reports(detail, n=n, n_per_region=n_per_region), days_df)


def run_nightly(
    lines: DataFrame,
    ip_ranges: DataFrame,
    target: DetailTarget,
    store: ReportStore,
    site: Site = DEFAULT_SITE,
    rejects: RejectPolicy = COUNT_REJECTS,
    n: int = TOP_N,
    n_per_region: int = TOP_N_PER_REGION,
) -> LoadCounts:
    """Run the full batch pipeline: load server logs, then refresh the loaded days' reports from the detail table.

    Both steps overwrite whole days, so the job is idempotent and can be rerun after an interruption at any point.
    """
    counts = load_access_logs(lines, ip_ranges, target, site, rejects)
    refresh_reports(
        read_detail(lines.sparkSession, target.folder, counts.days),
        store,
        counts.days,
        n,
        n_per_region,
    )
    return counts


def load_reports(
    reports: DataFrame, store: ReportStore, quarantine_folder: str
) -> dict[str, int]:
    """Load existing report rows into keyed tables, overwriting their days, and return row counts by outcome.

    Rows that violate a key or column constraint overwrite the table in ``quarantine_folder``, with their ``outcome``.
    """
    with cached(validate_reports(reports)) as validated:
        valid_reports = validated.filter(col("outcome") == LOADED).drop("outcome")
        store.replace_days(valid_reports, valid_reports)
        files.overwrite_table(
            validated.filter(col("outcome") != LOADED), quarantine_folder
        )
        return dict(sorted(validated.groupBy("outcome").count().collect()))


def _create_days_df(spark: SparkSession, days: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(days)).cast("array<string>")).alias("log_day")
    )
