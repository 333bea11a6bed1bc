"""Reconciliation of the batch and streaming layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from footfall.functions.measures import traffic_aggs
from footfall.functions.times import format_day, to_local_time
from footfall.operators import quality, screening
from footfall.operators.cleaning import read_server_lines
from footfall.operators.detail import visits_to_detail
from footfall.operators.joins import skew_safe_join
from footfall.settings import DEFAULT_SITE, Site
from footfall.workspace import materialize

_DAY_ITEM = ("log_day", "cms_type", "cms_id")


def merge_daily_totals(
    detail: DataFrame, visits: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute current totals per day and item, using ``detail`` for loaded days and streaming ``visits`` otherwise.

    ``layer`` identifies the source. No day is counted from both.
    """

    def aggregate_totals(df: DataFrame, layer: str) -> DataFrame:
        by_item = df.filter(quality.is_content()).groupBy(*_DAY_ITEM)
        return by_item.agg(lit(layer).alias("layer"), *traffic_aggs())

    loaded_days = materialize(detail.select("log_day").distinct(), "loaded-days")
    stream = skew_safe_join(
        visits_to_detail(visits.filter(quality.has_time()), site),
        loaded_days,
        ["log_day"],
        "left_anti",
    )
    return aggregate_totals(detail, "batch").unionByName(
        aggregate_totals(stream, "stream")
    )


def compare_cleaning_rules(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the days and items whose hit counts differ between batch and streaming cleaning of the same lines."""

    def tag_layer(is_counted: Column, is_stream: bool) -> Column:
        return when(is_counted, struct(*_DAY_ITEM, lit(is_stream).alias("is_live")))

    batch_hit = tag_layer(col("outcome") == screening.ACCEPTED, is_stream=False).alias(
        "batch"
    )
    parsed = screening.parse_both_stages(lines, site).select("line", batch_hit)
    visits = read_server_lines(parsed, site, keep_all=True)
    visits = visits.withColumn(
        "log_day", format_day(to_local_time(col("time_ms"), site.time_zone))
    )
    stream_hit = tag_layer(
        col("is_kept") & (quality.verdict() == quality.OK), is_stream=True
    )
    return (
        visits.select(inline(array("batch", stream_hit)))
        .filter(isnotnull("is_live"))
        .groupBy(*_DAY_ITEM)
        .agg(
            count_if(~col("is_live")).alias("batch_hits"),
            count_if("is_live").alias("stream_hits"),
        )
        .withColumn("gap", col("stream_hits") - col("batch_hits"))
        .filter(col("gap") != 0)
    )
