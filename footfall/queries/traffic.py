"""Exact and approximate traffic aggregates."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import estimates, reconciliation, traffic
from footfall.plans import derived_tables
from footfall.queries import inputs
from footfall.sources.dataset import read_table
from footfall.workspace import make_scratch_folder


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, visitors and bytes by day and site section, with subtotals and a grand total."""
    return traffic.site_summary(inputs.detail(spark, data_dir))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of views, visitors and bytes by region."""
    return traffic.region_distribution(inputs.detail(spark, data_dir))


def provider_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, visitors and bytes by country and network provider."""
    return traffic.provider_traffic(
        inputs.detail(spark, data_dir), inputs.ip_ranges(spark, data_dir)
    )


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, visitors and bytes by referrer host."""
    return traffic.referrer_hosts(inputs.detail(spark, data_dir))


def peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak and 95th-percentile bytes per five-minute interval."""
    return traffic.peak_bandwidth(inputs.detail(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly page views, flagging anomalies against the baseline for that hour of day."""
    return traffic.hourly_anomalies(inputs.detail(spark, data_dir))


def batch_stream_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up-to-date daily item totals, using the detail table for loaded days and the stream for the rest."""
    visits = read_table(spark, data_dir, "visit_events")
    return reconciliation.merge_daily_totals(inputs.detail(spark, data_dir), visits)


def approx_daily_content_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hits and approximate unique visitors per day and content item."""
    return estimates.daily_content_visitors(inputs.detail(spark, data_dir))


def approx_weekly_region_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a visitor sketch per day and region, then compute rolling seven-day metrics from the sketches alone."""
    sketch_dir = f"{make_scratch_folder(spark, 'sketches')}/regions"
    derived_tables.write_region_summaries(inputs.detail(spark, data_dir), sketch_dir)
    return estimates.estimate_rolling_region_visitors(
        derived_tables.read_region_summaries(spark, sketch_dir)
    )


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail response sizes per day and site section."""
    return estimates.response_size_quantiles(inputs.detail(spark, data_dir))


def approx_heavy_urls(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the heavy-hitter URLs that account for at least ``min_share`` of all requests."""
    return estimates.heavy_urls(inputs.detail(spark, data_dir), min_share)
