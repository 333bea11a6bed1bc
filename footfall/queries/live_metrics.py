"""Windowed metrics and late-data audits, streamed from a dataset's decoded visits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.metrics import counts, lateness, monitoring
from footfall.metrics.windows import WindowMetric
from footfall.models.anomalies import AnomalyScores, NormalTraffic
from footfall.queries import inputs
from footfall.sources.dataset import stream_table
from footfall.sources.files import empty_table
from footfall.sources.history_tables import FolderHistory
from footfall.streaming.lateness import start_lateness_audit
from footfall.streaming.metrics import metric_schema, start_metric
from footfall.workspace import make_scratch_folder


def stream_pv_uv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per item in one-minute tumbling windows."""
    return _run_metric_stream(spark, data_dir, counts.PageViews(sizes=(1,)))


def stream_pv_uv_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per item in five-minute tumbling windows."""
    return _run_metric_stream(spark, data_dir, counts.PageViews(sizes=(5,)))


def stream_sliding_content_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per item in five-minute windows that slide every minute."""
    return _run_metric_stream(spark, data_dir, counts.ContentHits())


def stream_hot_content(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by hits in five-minute windows that slide every minute."""
    return _run_metric_stream(spark, data_dir, counts.HotContent(n=n))


def stream_online_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide unique visitors in five-minute windows that slide every minute."""
    return _run_metric_stream(spark, data_dir, counts.OnlineVisitors())


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide unique visitors in one-minute tumbling windows."""
    return _run_metric_stream(spark, data_dir, counts.ACTIVE_VISITORS)


def stream_approx_online_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate online visitors every minute, using state that does not grow with the number of visitors."""
    return _run_metric_stream(spark, data_dir, monitoring.EstimatedOnlineVisitors())


def stream_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, visitors and bytes per region in five-minute tumbling windows, for a live map."""
    return _run_metric_stream(
        spark, data_dir, monitoring.RegionActivity(inputs.ip_ranges(spark, data_dir))
    )


def stream_online_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests with a five-minute inactivity gap."""
    return _run_metric_stream(spark, data_dir, monitoring.OnlineSessions())


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 20
) -> DataFrame:
    """Return an alert for each IP address and minute with at least ``threshold`` requests."""
    return _run_metric_stream(spark, data_dir, monitoring.BurstAlerts(threshold))


def live_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each minute's site-wide, per-item and per-region traffic against the historical baseline."""
    return _run_metric_stream(
        spark,
        data_dir,
        AnomalyScores(NormalTraffic.learn(inputs.detail(spark, data_dir)), threshold),
    )


def late_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that arrived behind the watermark, with the number of sliding windows each missed."""
    return _run_lateness_audit(spark, data_dir, lateness.late_visits)


def stream_counts_after_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits per item and sliding window, split into those a live run counts and those it drops as late."""
    return lateness.merge_counts(
        _run_lateness_audit(spark, data_dir, lateness.counts_after_lateness)
    )


def _run_metric_stream(
    spark: SparkSession, data_dir: str, metric: WindowMetric
) -> DataFrame:
    work_dir = make_scratch_folder(spark, "metric")
    history_table = FolderHistory(spark, f"{work_dir}/windows")
    visits_df = stream_table(spark, data_dir, "visit_events")
    start_metric(
        "metric",
        visits_df,
        metric,
        inputs.create_backlog_run(work_dir),
        history_table.append,
    ).awaitTermination()
    return history_table.read(metric_schema(spark, metric))


def _run_lateness_audit(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    work_dir = make_scratch_folder(spark, "lateness")
    audit_table = FolderHistory(spark, f"{work_dir}/findings")
    visits_df = stream_table(spark, data_dir, "visit_events", in_one_batch=True)
    start_lateness_audit(
        "lateness",
        visits_df,
        report,
        inputs.create_backlog_run(work_dir),
        audit_table.append,
    ).awaitTermination()
    return audit_table.read(
        report(empty_table(spark, schemas.WATERMARKED_VISITS)).schema
    )
