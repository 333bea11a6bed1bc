"""Dashboard views of historical window metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit

from footfall.metrics.windows import window_size_label
from footfall.operators.ranking import leaderboard, with_global_row_number


def get_latest_page_views(page_views: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest page view rows. For windows with the same end time, the longer one sorts first."""
    return leaderboard(
        page_views, [desc("window_end"), "window_start", "cms_type", "cms_id"], limit
    )


def get_ranking_history(
    rankings: DataFrame, max_rank: int = 10, limit: int | None = None
) -> DataFrame:
    """Return past rankings numbered by ``place``: latest window first, then by rank, up to ``limit`` rows if set."""
    top_ranked = rankings.filter(col("rank_num") <= max_rank)
    order_by = [desc("window_end"), "rank_num"]
    if limit is not None:
        return leaderboard(top_ranked, order_by, limit).withColumn(
            "place", col("place").cast("long")
        )
    return with_global_row_number(top_ranked, order_by)


def get_online_trend(online: DataFrame, limit: int = 60) -> DataFrame:
    """Return the latest ``limit`` online visitor counts, newest first."""
    return leaderboard(
        online.select("window_end", "online_count"), [desc("window_end")], limit
    )


def union_histories(
    page_views: DataFrame, rankings: DataFrame, online: DataFrame
) -> DataFrame:
    """Union the three histories, labeled by a ``metric`` column. Measures that do not apply to a metric are null."""
    views = page_views.withColumn("metric", concat(lit("pv_uv_"), window_size_label()))
    views = views.withColumnsRenamed({"pv": "hits", "uv": "visitors"})
    hot_content = rankings.withColumn("metric", lit("hot")).withColumnRenamed(
        "access_count", "hits"
    )
    site_wide_columns = {"metric": lit("online"), "cms_type": lit(""), "cms_id": lit(0)}
    visitors = online.withColumns(site_wide_columns).withColumnRenamed(
        "online_count", "visitors"
    )
    history = views.unionByName(hot_content, allowMissingColumns=True).unionByName(
        visitors, allowMissingColumns=True
    )
    return history.select(
        "metric",
        "window_start",
        "window_end",
        "cms_type",
        "cms_id",
        "hits",
        "visitors",
        "rank_num",
    )
