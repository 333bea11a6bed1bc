"""Traffic metrics by time, site section, region, network provider and referrer host."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    format_string,
    get,
    greatest,
    grouping_id,
    inline,
    left,
    lit,
    max_by,
    median,
    sort_array,
    struct,
    when,
)

from footfall import schemas
from footfall.analytics.timeline import (
    DAY_SECONDS,
    fill_missing_slots,
    slot_of_day,
    timed,
)
from footfall.functions.addresses import or_unknown
from footfall.functions.measures import total_traffic, traffic_aggs, visitor
from footfall.functions.times import format_day, from_local_seconds
from footfall.functions.urls import extract_url_host
from footfall.operators.quality import is_content
from footfall.operators.regions import with_region_fields
from footfall.settings import DEFAULT_SITE, Site

# Grain -> (period length in seconds, length of the local timestamp prefix used as the period label).
GRAINS = {"minute": (60, 16), "hour": (3600, 13), "day": (DAY_SECONDS, 10)}

_BANDWIDTH_SLOT_SECONDS = 300


def content_rollup(detail: DataFrame) -> DataFrame:
    """Aggregate page views, unique visitors and bytes per item at every grain, with each period's ``log_day``.

    Unique visitors are not additive across periods, so each request is exploded to all grains in a single scan.
    Periods use numeric keys during the shuffle and are labelled afterwards.
    """
    length = col("length")
    start = from_local_seconds(col("start"))
    grain_specs = (
        when(
            length == seconds,
            struct(lit(grain).alias("grain"), lit(width).alias("width")),
        )
        for grain, (seconds, width) in GRAINS.items()
    )
    return (
        timed(detail.filter(is_content()))
        .withColumn("length", explode(lit([seconds for seconds, _ in GRAINS.values()])))
        .groupBy(
            "length",
            (col("seconds") - col("seconds") % length).alias("start"),
            "cms_type",
            "cms_id",
        )
        .agg(*traffic_aggs())
        .select("*", inline(array(coalesce(*grain_specs))))
        .withColumns(
            {
                "period_label": left(start.cast("string"), "width"),
                "log_day": format_day(start),
            }
        )
        .select(schemas.CONTENT_ROLLUP.names)
    )


def site_summary(detail: DataFrame) -> DataFrame:
    """Compute a cube of traffic totals over day and section. Rolled-up dimensions are set to ``*``.

    Requests are pre-aggregated by day, section and visitor before the cube expands them to four grouping sets.
    """
    requests = detail.fillna({"cms_type": ""}).withColumn("visitor", visitor())
    visitor_totals = requests.groupBy("log_day", "cms_type", "visitor").agg(
        count("*").alias("pv"), total_traffic()
    )
    grain = get(lit(["day_type", "day", "type", "all"]), grouping_id().cast("int"))
    totals = visitor_totals.cube("log_day", "cms_type").agg(
        grain.alias("grain"),
        F.sum("pv").alias("pv"),
        count_distinct("visitor").alias("uv"),
        F.sum("traffics").alias("traffics"),
    )
    return totals.fillna("*", ["log_day", "cms_type"]).select(
        "grain", "log_day", "cms_type", "pv", "uv", "traffics"
    )


def region_distribution(detail: DataFrame) -> DataFrame:
    """Aggregate traffic per day and region, with each region's ``pv_share`` of the day's requests."""
    regions = detail.groupBy("log_day", or_unknown(col("city")).alias("city")).agg(
        *traffic_aggs()
    )
    return regions.withColumn(
        "pv_share", col("pv") / F.sum("pv").over(Window.partitionBy("log_day"))
    )


def provider_traffic(detail: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Aggregate traffic per day, country and network provider."""
    enriched = with_region_fields(detail, ip_ranges, "country", "provider")
    return enriched.groupBy("log_day", "country", "provider").agg(*traffic_aggs())


def referrer_hosts(detail: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Aggregate traffic per day and referrer host, flagging internal referrers with ``own_site``."""
    hosts = detail.groupBy("log_day", extract_url_host(col("url")).alias("host")).agg(
        *traffic_aggs()
    )
    is_internal = (col("host") == site.domain) | col("host").endswith(f".{site.domain}")
    return hosts.select(
        "log_day", "host", is_internal.alias("own_site"), "pv", "uv", "traffics"
    )


def peak_bandwidth(detail: DataFrame) -> DataFrame:
    """Compute daily total bytes and the peak and 95th-percentile bytes per five-minute slot, as in burstable billing.

    Slots without requests count as 0. Ties for the peak are broken by the earliest slot.
    """
    slots_per_day = DAY_SECONDS // _BANDWIDTH_SLOT_SECONDS
    totals = (
        timed(detail)
        .groupBy("date", slot_of_day(_BANDWIDTH_SLOT_SECONDS).alias("slot"))
        .agg(total_traffic())
    )
    peak_minute = max_by("slot", struct("traffics", -col("slot"))) * (
        _BANDWIDTH_SLOT_SECONDS // 60
    )
    by_date = fill_missing_slots(totals, "slot", slots_per_day, "traffics").groupBy(
        "date"
    )
    return by_date.agg(
        format_day(col("date")).alias("log_day"),
        F.sum("traffics").alias("total_bytes"),
        F.max("traffics").alias("peak_bytes"),
        format_string("%02d:%02d", floor(peak_minute / 60), peak_minute % 60).alias(
            "peak_slot"
        ),
        element_at(
            sort_array(collect_list("traffics")), math.ceil(0.95 * slots_per_day)
        ).alias("p95_bytes"),
    ).drop("date")


def hourly_anomalies(detail: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Classify hourly page views as ``high``, ``low`` or ``normal`` relative to the same hour across all days.

    ``usual_pv`` is the median and ``spread`` the median absolute deviation (MAD), which keeps the baseline robust
    to the spikes and outages being detected. An hour is anomalous if it deviates by more than ``tolerance`` MADs.
    """
    hourly_pv = (
        timed(detail)
        .groupBy("date", slot_of_day(3600).alias("hour_of_day"))
        .agg(count("*").alias("pv"))
    )
    hour_window = Window.partitionBy("hour_of_day")
    residual = col("pv") - col("usual_pv")
    margin = tolerance * greatest("spread", lit(1.0))
    return (
        fill_missing_slots(hourly_pv, "hour_of_day", 24, "pv")
        .withColumn("usual_pv", median("pv").over(hour_window))
        .withColumn("spread", median(F.abs(residual)).over(hour_window))
        .withColumn(
            "verdict",
            when(residual > margin, "high")
            .when(residual < -margin, "low")
            .otherwise("normal"),
        )
        .select(
            format_day(col("date")).alias("log_day"),
            "hour_of_day",
            "pv",
            "usual_pv",
            "spread",
            "verdict",
        )
    )
