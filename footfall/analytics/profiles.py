"""Visitor profiles, built from daily aggregates to avoid rescanning historical detail data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    floor,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from footfall import schemas
from footfall.analytics.timeline import DAY_SECONDS, timed
from footfall.functions.addresses import or_unknown
from footfall.functions.measures import total_traffic
from footfall.functions.times import from_local_seconds
from footfall.operators.quality import is_content, is_identified

_ITEM = ("cms_type", "cms_id")


def aggregate_daily_visitor_activity(detail: DataFrame) -> DataFrame:
    """Aggregate ``first`` and ``last`` times, latest ``city``, hits and bytes per log day, date, visitor and item."""
    requests = timed(detail.filter(is_identified())).withColumn(
        "city", or_unknown(col("city"))
    )
    item_cols = (when(is_content(), col(name)).alias(name) for name in _ITEM)
    summaries = requests.groupBy("log_day", "date", "ip", *item_cols).agg(
        *_first_last_seen_aggs("seconds", "seconds"),
        count("*").alias("hits"),
        total_traffic(),
    )
    return summaries.select(schemas.VISITOR_DAYS.names)


def profiles(summaries: DataFrame) -> DataFrame:
    """Build one profile per visitor from the output of :func:`aggregate_daily_visitor_activity`.

    A profile has the first and last visit, totals, latest region and most visited item. Ties are broken by the
    smaller region, type and id. Only hits are shuffled per item; other metrics are aggregated directly by visitor.
    Every step uses partial aggregation before the shuffle, so a hot IP is spread across many tasks.
    """
    totals = summaries.groupBy("ip").agg(
        *_first_last_seen_aggs("first", "last"),
        size(collect_set(floor(col("first") / DAY_SECONDS)))
        .cast("long")
        .alias("active_days"),
        *(F.sum(name).alias(name) for name in ("hits", "traffics")),
    )
    item_hits = (
        summaries.filter(isnotnull("cms_id"))
        .groupBy("ip", *_ITEM)
        .agg(F.sum("hits").alias("hits"))
    )
    top_item = F.min(struct(-col("hits"), *_ITEM)).alias("top")
    visitors = totals.join(
        item_hits.groupBy("ip").agg(count("*").alias("item_count"), top_item),
        "ip",
        "left",
    )
    return visitors.select(
        "ip",
        *(
            from_local_seconds(col(name)).cast("string").alias(f"{name}_seen")
            for name in ("first", "last")
        ),
        "active_days",
        "hits",
        "traffics",
        col("city").alias("last_city"),
        coalesce("item_count", lit(0)).alias("item_count"),
        coalesce("top.cms_type", lit("")).alias("top_type"),
        coalesce("top.cms_id", lit(0)).alias("top_id"),
    )


def _first_last_seen_aggs(first_col: str, last_col: str) -> list[Column]:
    latest = F.min(struct((-col(last_col)).alias("negated"), "city"))
    return [
        F.min(first_col).alias("first"),
        (-latest["negated"]).alias("last"),
        latest["city"].alias("city"),
    ]
