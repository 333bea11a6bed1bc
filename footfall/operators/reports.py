"""Daily aggregates over the detail table and the six top-N reports built on them.

Each function processes one ``day`` or, by default, all days in one run; ranks are computed per day. Requests are
partially aggregated before the shuffle, so a hot key costs one row per task. Ties are broken by the smaller id
or IP address, so reruns write the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from footfall import schemas
from footfall.functions.addresses import or_unknown
from footfall.functions.measures import total_traffic
from footfall.functions.times import parse_day
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.joins import skew_safe_join
from footfall.operators.ranking import top_n_per_group
from footfall.workspace import materialize

TOP_N = 10
TOP_N_PER_REGION = 3

RANKED_TYPES = ("video", "article", "code")
REPORT_NAMES = ("video", "video_city", "video_traffic", "article", "code", "ip")

# Key columns of each report, in addition to the day.
REPORT_KEYS = {name: ("cms_id",) for name in REPORT_NAMES} | {
    "video_city": ("cms_id", "city"),
    "ip": ("ip",),
}


def is_report_key_column(column: str) -> Column:
    """Return whether ``column`` is part of the key for a row's ``report``."""
    return col("report").isin(
        *(name for name, key in REPORT_KEYS.items() if column in key)
    )


def filter_report_scope(
    detail: DataFrame, day: str | None = None, cms_types: Sequence[str] | None = None
) -> DataFrame:
    """Filter to requests with an item id, optionally restricted to one day and the given content types."""
    filtered = detail.filter(col("cms_id") != 0)
    if day is not None:
        filtered = filtered.filter(col("log_day") == day)
    if cms_types is not None:
        filtered = filtered.filter(col("cms_type").isin(*cms_types))
    return filtered


def content_counts(
    detail: DataFrame, day: str | None = None, cms_types: Sequence[str] = RANKED_TYPES
) -> DataFrame:
    """Count hits per day and item."""
    return (
        filter_report_scope(detail, day, cms_types)
        .groupBy("log_day", "cms_type", "cms_id")
        .agg(_hit_count())
    )


def region_video_counts(detail: DataFrame, day: str | None = None) -> DataFrame:
    """Count hits per day, region and video."""
    city = or_unknown(col("city")).alias("city")
    return (
        filter_report_scope(detail, day, ["video"])
        .groupBy("log_day", city, "cms_id")
        .agg(_hit_count())
    )


def video_traffic(detail: DataFrame, day: str | None = None) -> DataFrame:
    """Sum the bytes served per day and video."""
    return (
        filter_report_scope(detail, day, ["video"])
        .groupBy("log_day", "cms_id")
        .agg(total_traffic())
    )


def ip_counts(detail: DataFrame, day: str | None = None) -> DataFrame:
    """Count hits on items of any type per day and IP address."""
    return (
        filter_report_scope(detail, day)
        .filter(isnotnull("ip"))
        .groupBy("log_day", "ip")
        .agg(_hit_count())
    )


def top_content(
    detail: DataFrame, cms_type: str, day: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return each day's ``n`` most visited items of one type."""
    return _daily_top_n(
        content_counts(detail, day, [cms_type]).drop("cms_type"), "times", "cms_id", n
    )


def top_videos_by_region(
    detail: DataFrame, day: str | None = None, n: int = TOP_N_PER_REGION
) -> DataFrame:
    """Return the ``n`` most visited videos per day and region, with their ``times_rank``."""
    counts = region_video_counts(detail, day).select(
        "log_day", "cms_id", "city", "times"
    )
    return top_n_per_group(
        counts, ["log_day", "city"], [desc("times"), "cms_id"], n, "times_rank"
    )


def top_videos_by_traffic(
    detail: DataFrame, day: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return each day's top ``n`` videos by bytes served."""
    return _daily_top_n(video_traffic(detail, day), "traffics", "cms_id", n)


def top_ips(detail: DataFrame, day: str | None = None, n: int = TOP_N) -> DataFrame:
    """Return each day's ``n`` most active IP addresses."""
    return _daily_top_n(ip_counts(detail, day), "times", "ip", n)


def video_leaderboard(detail: DataFrame, limit: int = 20) -> DataFrame:
    """Rank the top videos across all days on two leaderboards: ``times`` by hits and ``traffics`` by bytes."""
    totals = (
        filter_report_scope(detail, cms_types=["video"])
        .groupBy("cms_id")
        .agg(_hit_count(), total_traffic())
    )
    unpivoted = totals.unpivot("cms_id", ["times", "traffics"], "board", "amount")
    ranked = top_n_per_group(unpivoted, ["board"], [desc("amount"), "cms_id"], limit)
    return ranked.select("board", "place", "cms_id", "amount")


def video_rank_changes(detail: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` videos per valid date with their previous day's hits and rank, even if outside the top.

    The previous rank is computed by counting the videos ranked at or above each one. This is an aggregation, so
    a day's full ranking is never sorted in a single task.
    """
    counts = content_counts(detail, cms_types=["video"])
    counts = materialize(
        with_columns_no_pushdown(counts, date=parse_day(col("log_day"))).filter(
            isnotnull("date")
        ),
        "videos",
    )
    previous = counts.select(
        date_add("date", 1).alias("date"), "cms_id", col("times").alias("prev_times")
    )
    top = top_n_per_group(counts, ["date"], [desc("times"), "cms_id"], n, "times_rank")
    candidates = previous.select(
        "date", col("cms_id").alias("rival_id"), col("prev_times").alias("rival_times")
    )
    ranks_at_or_above = (col("rival_times") > col("prev_times")) | (
        (col("rival_times") == col("prev_times")) & (col("rival_id") <= col("cms_id"))
    )
    matched = materialize(
        top.join(previous, ["date", "cms_id"]).select("date", "cms_id", "prev_times"),
        "top-videos",
    )
    previous_ranks = (
        skew_safe_join(candidates, matched, ["date"])
        .groupBy("date", "cms_id", "prev_times")
        .agg(count_if(ranks_at_or_above).cast("int").alias("prev_rank"))
    )
    changes = top.join(previous_ranks, ["date", "cms_id"], "left").fillna(
        {"prev_times": 0}
    )
    return changes.select(
        "log_day", "cms_id", "times", "times_rank", "prev_times", "prev_rank"
    )


def daily_reports(
    detail: DataFrame,
    day: str | None = None,
    n: int = TOP_N,
    n_per_region: int = TOP_N_PER_REGION,
) -> DataFrame:
    """Return the union of all six reports, with the report name in ``report`` and its metric in ``amount``.

    The five item reports come from one aggregation and the IP report from another. Each reads only the
    columns it needs, which is cheaper than caching the requests for six separate jobs.
    """
    ip_totals = (
        ip_counts(detail, day)
        .withColumnRenamed("times", "amount")
        .withColumn("report", lit("ip"))
    )
    candidates = _aggregate_item_reports(detail, day).unionByName(
        ip_totals, allowMissingColumns=True
    )
    order = [desc("amount"), "cms_id", "ip"]
    ranked = top_n_per_group(
        candidates, ["report", "log_day", "city"], order, max(n, n_per_region)
    )
    is_regional = col("report") == "video_city"
    return (
        ranked.filter(col("place") <= when(is_regional, n_per_region).otherwise(n))
        .withColumn("times_rank", when(is_regional, col("place")))
        .select(schemas.REPORTS.names)
    )


def _aggregate_item_reports(detail: DataFrame, day: str | None) -> DataFrame:
    """Compute every item's ``amount`` for each of the five item reports that applies to it."""
    is_video = col("cms_type") == "video"
    totals = (
        filter_report_scope(detail, day, RANKED_TYPES)
        .groupBy(
            "log_day",
            "cms_type",
            "cms_id",
            when(is_video, or_unknown(col("city"))).alias("region"),
        )
        .agg(_hit_count(), total_traffic())
    )

    def build_entry(report: Column, amount_col: str, city: Column) -> Column:
        return struct(
            report.alias("report"), col(amount_col).alias("amount"), city.alias("city")
        )

    null_city = lit(None).cast("string")
    entries = array(
        build_entry(col("cms_type"), "times", null_city),
        build_entry(lit("video_traffic"), "traffics", null_city),
        build_entry(lit("video_city"), "times", col("region")),
    )
    return (
        totals.select(
            "log_day",
            "cms_id",
            inline(F.slice(entries, 1, when(is_video, 3).otherwise(1))),
        )
        .groupBy("report", "log_day", "city", "cms_id")
        .agg(F.sum("amount").alias("amount"))
    )


def _daily_top_n(totals: DataFrame, metric_col: str, key_col: str, n: int) -> DataFrame:
    return top_n_per_group(totals, ["log_day"], [desc(metric_col), key_col], n).drop(
        "place"
    )


def _hit_count() -> Column:
    return count("*").alias("times")
