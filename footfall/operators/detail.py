"""Transformations that build and update the detail table, which has one row per request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall import schemas
from footfall.functions.addresses import mask_ip
from footfall.functions.text import strip_query_and_fragment
from footfall.functions.times import format_day, to_local_time
from footfall.operators.regions import with_city
from footfall.settings import DEFAULT_SITE, Site


def build_detail(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Build detail rows from the lines parsed by the second batch stage, keeping each row's ``outcome``."""
    return with_city(parsed, ip_ranges).select(*schemas.DETAIL.names, "outcome")


def visits_to_detail(visits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Replace ``time_ms`` with the local ``log_time`` and ``log_day`` so that batch reports can read visits."""
    local_time = to_local_time(col("time_ms"), site.time_zone)
    localized = visits.withColumns(
        {"log_time": local_time.cast("string"), "log_day": format_day(local_time)}
    )
    return localized.select(
        [name for name in schemas.DETAIL.names if name in localized.columns]
    )


def refresh_regions(detail: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Rerun the region lookup for every IP; ``changed`` flags rows whose ``city`` differs from the stored value."""
    enriched = with_city(detail.withColumnRenamed("city", "_stored_city"), ip_ranges)
    changed = ~col("city").eqNullSafe(col("_stored_city"))
    return enriched.select(*schemas.DETAIL.names, changed.alias("changed"))


def mask(detail: DataFrame) -> DataFrame:
    """Redact data that could identify a visitor: the end of the IP address and the URL's query and fragment."""
    return detail.withColumns(
        {"ip": mask_ip(col("ip")), "url": strip_query_and_fragment(col("url"))}
    )
