"""Daily counts and top-N reports over the detail table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import reports
from footfall.operators.reports import TOP_N, TOP_N_PER_REGION
from footfall.queries import inputs
from footfall.sources.dataset import read_table
from footfall.sources.report_stores import select_reports


def content_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits per video, article and coding exercise."""
    return reports.content_counts(inputs.detail(spark, data_dir))


def region_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits per video and region."""
    return reports.region_video_counts(inputs.detail(spark, data_dir))


def video_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the daily bytes served per video."""
    return reports.video_traffic(inputs.detail(spark, data_dir))


def ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits on content items per IP address."""
    return reports.ip_counts(inputs.detail(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` videos by hits."""
    return reports.top_content(inputs.detail(spark, data_dir), "video", n=n)


def top_videos_by_region(
    spark: SparkSession, data_dir: str, n: int = TOP_N_PER_REGION
) -> DataFrame:
    """Return the top ``n`` videos by hits for each day and region."""
    return reports.top_videos_by_region(inputs.detail(spark, data_dir), n=n)


def top_videos_by_traffic(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each day's top ``n`` videos by bytes served."""
    return reports.top_videos_by_traffic(inputs.detail(spark, data_dir), n=n)


def top_articles(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` articles by hits."""
    return reports.top_content(inputs.detail(spark, data_dir), "article", n=n)


def top_code(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` coding exercises by hits."""
    return reports.top_content(inputs.detail(spark, data_dir), "code", n=n)


def top_ips(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` IP addresses by hits on content items."""
    return reports.top_ips(inputs.detail(spark, data_dir), n=n)


def video_leaderboard(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the all-time top videos, ranked separately by hits and by bytes served."""
    return reports.video_leaderboard(inputs.detail(spark, data_dir), limit)


def video_rank_changes(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each day's top ``n`` videos with their hits and rank on the previous day."""
    return reports.video_rank_changes(inputs.detail(spark, data_dir), n)


def read_stored_report(
    spark: SparkSession,
    data_dir: str,
    day: str = "20240310",
    names: Sequence[str] = ("video", "video_city"),
) -> DataFrame:
    """Read the stored rows of the named reports for ``day``, without recomputing them."""
    return select_reports(read_table(spark, data_dir, "stored_reports"), day, names)
