"""Dashboard queries over the metric history and the serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from footfall.metrics import history, serving
from footfall.metrics.counts import HotContent, OnlineVisitors, PageViews
from footfall.plans import live
from footfall.sources.dataset import read_table
from footfall.sources.serving_stores import FolderServingStore
from footfall.workspace import make_scratch_folder

# Default as-of time for serving store lookups: 11 March 2024, 01:30 at UTC+8.
DEFAULT_NOW_MS = 1_710_091_800_000


def latest_pv_uv(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest rows of the page view and unique visitor history."""
    return history.get_latest_page_views(
        PageViews().newest(read_table(spark, data_dir, "visit_events"), limit), limit
    )


def hot_content_history(
    spark: SparkSession, data_dir: str, max_rank: int = 10
) -> DataFrame:
    """Return all historical top-N content rankings, newest first."""
    return history.get_ranking_history(
        HotContent(n=max_rank).over(read_table(spark, data_dir, "visit_events")),
        max_rank,
    )


def online_trend(spark: SparkSession, data_dir: str, limit: int = 60) -> DataFrame:
    """Return the latest points of the online visitor time series."""
    return history.get_online_trend(
        OnlineVisitors().newest(read_table(spark, data_dir, "visit_events"), limit),
        limit,
    )


def serving_key_listing(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "realtime:",
    now_ms: int = DEFAULT_NOW_MS,
) -> DataFrame:
    """List the store's unexpired keys that start with ``prefix``, with their size and TTL."""
    return serving.list_keys(
        read_table(spark, data_dir, "serving_entries"), now_ms, prefix
    )


def serving_pv_uv_lookup(
    spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """Return the store's unexpired page view hashes as one typed row per item and window."""
    return serving.read_page_views(
        read_table(spark, data_dir, "serving_entries"), now_ms
    )


def serving_online_lookup(
    spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """Return the store's unexpired online visitor counts as one typed row per window."""
    return serving.read_online_counts(
        read_table(spark, data_dir, "serving_entries"), now_ms
    )


def serving_top_members(
    spark: SparkSession, data_dir: str, limit: int = 10, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """Return the highest-scoring members of each unexpired ranking in the store."""
    return serving.top_members(
        read_table(spark, data_dir, "serving_entries"), now_ms, limit
    )


def serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed metrics into a copy of the store as of the latest arrival time and return its entries."""
    visits_df = read_table(spark, data_dir, "visit_events")
    existing_df = read_table(spark, data_dir, "serving_entries")
    now_ms = visits_df.agg(unix_millis(F.max("arrived_at"))).first()[0]
    if now_ms is None:
        return existing_df
    store = FolderServingStore(
        spark, f"{make_scratch_folder(spark, 'upsert')}/store", clock=lambda: now_ms
    )
    store.load(existing_df)
    outputs = [live.page_views(sizes=(1,)), live.hot_content(), live.online_visitors()]
    live.recompute_metrics(visits_df, outputs, store, write_id=f"recomputed-{now_ms}")
    store.compact()
    return store.read()
