"""Sketch-based aggregations for metrics whose exact computation would shuffle every visitor or URL."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from footfall.functions.addresses import or_unknown
from footfall.functions.measures import visitor_sketch
from footfall.functions.text import is_non_empty
from footfall.functions.times import format_day, parse_day
from footfall.operators.quality import is_content, is_identified
from footfall.workspace import materialize

_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
_URL_BUCKETS = 1 << 16


def daily_content_visitors(detail: DataFrame) -> DataFrame:
    """Compute exact page views and approximate unique visitors per day and item."""
    by_item = detail.filter(is_content() & is_identified()).groupBy(
        "log_day", "cms_type", "cms_id"
    )
    sketches = by_item.agg(count("*").alias("pv"), visitor_sketch())
    return sketches.withColumn("approx_uv", hll_sketch_estimate("visitors")).drop(
        "visitors"
    )


def summarize_daily_regions(detail: DataFrame) -> DataFrame:
    """Compute page views and an HLL sketch of visitors per valid day and region."""
    by_region = detail.filter(is_identified()).groupBy(
        "log_day", or_unknown(col("city")).alias("city")
    )
    return by_region.agg(count("*").alias("pv"), visitor_sketch()).filter(
        parse_day(col("log_day")).isNotNull()
    )


def estimate_rolling_region_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Compute page views and approximate visitors over the trailing ``days`` from :func:`summarize_daily_regions`."""
    exploded = summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    window_end = format_day(date_add(parse_day(col("log_day")), col("age")))
    rolling_totals = exploded.groupBy(window_end.alias("log_day"), "city").agg(
        F.min("age").alias("age"),
        F.sum("pv").alias("weekly_pv"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_weekly_uv"),
    )
    return rolling_totals.filter(col("age") == 0).drop("age")


def response_size_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate response size quantiles per day and section, with a relative rank error of about ``1 / accuracy``."""
    by_section = (
        detail.filter(isnotnull("traffic"))
        .fillna({"cms_type": ""})
        .groupBy("log_day", "cms_type")
    )
    quantiles = percentile_approx("traffic", list(_QUANTILES.values()), accuracy)
    return by_section.agg(
        count("*").alias("hits"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        F.max("traffic").alias("max_bytes"),
    )


def heavy_urls(detail: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter URLs with at least ``min_share`` of all requests, without shuffling the long tail.

    The first pass counts requests in a fixed number of hash buckets, as in a count-min sketch. A heavy hitter's
    bucket must reach the threshold, and at most ``1 / min_share`` buckets can. The second pass counts only the
    URLs in those buckets, so there are no false negatives and the counts are exact.
    """
    urls = detail.filter(is_non_empty(col("url"))).select("url")
    urls = urls.withColumn("bucket", pmod(xxhash64("url"), lit(_URL_BUCKETS)))
    bucket_counts = materialize(urls.groupBy("bucket").count(), "url-buckets")
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    threshold = math.ceil(Fraction(str(min_share)) * total)
    heavy_buckets = broadcast(
        bucket_counts.filter(col("count") >= threshold)
    )  # At most _URL_BUCKETS rows
    return (
        urls.join(heavy_buckets, "bucket", "left_semi")
        .groupBy("url")
        .agg(
            count("*").alias("approx_hits"), lit(total).cast("long").alias("total_hits")
        )
        .filter(col("approx_hits") >= threshold)
    )
