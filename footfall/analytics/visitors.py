"""Visitor behaviour analytics: sessionization, retention and funnels.

A single IP, such as a gateway or a bot, can account for a large share of all requests. To avoid skew, no function
here sorts a visitor's raw requests. They are first aggregated into time buckets, whose count the date range bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from footfall.analytics.timeline import timed
from footfall.functions.measures import total_traffic
from footfall.functions.times import format_day, from_local_seconds
from footfall.operators.quality import is_content, is_identified
from footfall.workspace import materialize

SESSION_GAP_SECONDS = 30 * 60


def sessions(detail: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per visitor session. A session ends after more than ``gap_seconds`` of inactivity.

    Requests are grouped into time buckets of ``gap_seconds``. No gap within a bucket can end a session, so session
    boundaries come from each bucket's first and last request. Items are then joined back for the distinct count.
    """
    requests = timed(detail.filter(is_identified())).withColumn(
        "slice", floor(col("seconds") / gap_seconds)
    )
    item_cols = [
        when(is_content(), col(name)).alias(name) for name in ("cms_type", "cms_id")
    ]
    item_stats = requests.groupBy("ip", "slice", *item_cols).agg(
        F.min("seconds").alias("first"),
        F.max("seconds").alias("last"),
        count("*").alias("hits"),
        total_traffic(),
    )
    item_stats = materialize(item_stats, "slices")

    buckets = item_stats.groupBy("ip", "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    visitor_window = Window.partitionBy("ip").orderBy("slice")
    is_same_session = col("first") - lag("last").over(visitor_window) <= gap_seconds
    buckets = buckets.withColumn(
        "opening", when(is_same_session, None).otherwise(col("first"))
    )
    session_starts = buckets.select(
        "ip", "slice", F.max("opening").over(visitor_window).alias("start")
    )
    return (
        item_stats.join(session_starts, ["ip", "slice"])
        .groupBy("ip", "start")
        .agg(
            from_local_seconds(col("start")).cast("string").alias("start_time"),
            from_local_seconds(F.max("last")).cast("string").alias("end_time"),
            (F.max("last") - col("start")).alias("duration_s"),
            F.sum("hits").alias("hits"),
            count_distinct("cms_type", "cms_id").alias("item_count"),
            F.sum("traffics").alias("traffics"),
        )
        .drop("start")
    )


def retention(detail: DataFrame) -> DataFrame:
    """Compute cohort retention: visitors first seen on ``cohort_day`` who are active ``day_offset`` days later."""
    cohorts = _active_dates(detail).withColumn(
        "cohort", F.min("date").over(Window.partitionBy("ip"))
    )
    return (
        cohorts.groupBy("cohort", datediff("date", "cohort").alias("day_offset"))
        .agg(count("*").alias("visitors"))
        .withColumn("cohort_size", F.max("visitors").over(Window.partitionBy("cohort")))
        .withColumn("retention", col("visitors") / col("cohort_size"))
        .select(
            format_day(col("cohort")).alias("cohort_day"),
            "day_offset",
            "visitors",
            "cohort_size",
            "retention",
        )
    )


def rolling_visitors(detail: DataFrame, days: int = 7) -> DataFrame:
    """Compute exact daily, new and rolling unique visitors per date, using a trailing window of ``days``.

    A visitor is counted from each active date until their next one, for at most ``days``. These intervals never
    overlap, so a plain sum gives the rolling total without a distinct count per window.
    """
    visitor_window = Window.partitionBy("ip").orderBy("date")
    span = least(datediff(lead("date").over(visitor_window), "date"), lit(days))
    spans = (
        _active_dates(detail)
        .select(
            "date",
            span.alias("span"),
            lag("date").over(visitor_window).isNull().alias("is_new"),
        )
        .groupBy("date", "span")
        .agg(count("*").alias("visitors"), count_if("is_new").alias("new"))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
    )
    is_active_day = col("offset") == 0
    totals = spans.groupBy(
        format_day(date_add("date", col("offset"))).alias("log_day")
    ).agg(
        F.sum(when(is_active_day, col("visitors"))).alias("daily_uv"),
        F.sum(when(is_active_day, col("new"))).alias("new_uv"),
        F.sum("visitors").alias("weekly_uv"),
    )
    return totals.filter(isnotnull("daily_uv"))


def learning_funnel(detail: DataFrame) -> DataFrame:
    """Count daily visitors at each ordered funnel step: ``opened`` a course, ``watched`` a video, ``practised``.

    A single aggregation reduces each visitor's day to the first course page time, the last exercise time and the
    set of video request times. The set holds at most 86,400 values, one per second of the day.
    """

    def event_time(cms_type: str) -> Column:
        return when(col("cms_type") == cms_type, col("seconds"))

    is_funnel_step = col("cms_type").isin("learn", "video", "code") & (
        col("cms_id") > 0
    )
    step_times = (
        timed(detail.filter(is_identified() & is_funnel_step))
        .groupBy("ip", "date")
        .agg(
            F.min(event_time("learn")).alias("opened_at"),
            collect_set(event_time("video")).alias("video_times"),
            F.max(event_time("code")).alias("practised_at"),
        )
        .filter(isnotnull("opened_at"))
        .withColumn(
            "watched_at",
            array_min(F.filter("video_times", lambda time: time > col("opened_at"))),
        )
    )
    return step_times.groupBy(format_day(col("date")).alias("log_day")).agg(
        count("*").alias("opened"),
        count("watched_at").alias("watched"),
        count_if(col("practised_at") > col("watched_at")).alias("practised"),
    )


def _active_dates(detail: DataFrame) -> DataFrame:
    return timed(detail.filter(is_identified())).select("ip", "date").distinct()
