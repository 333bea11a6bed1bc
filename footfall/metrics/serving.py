"""Key-value format for serving real-time metrics to dashboards.

Each entry holds one value: a hash field, a sorted-set member or a plain string. ``{end}`` is the window end in
local time, formatted as ``yyyy-MM-dd_HH:mm``, or in epoch milliseconds if it is outside the timestamp range.

======  ==========================================  ==================
Kind    ``store_key``                               ``field_name``
======  ==========================================  ==================
hash    ``realtime:pv:uv:{type}:{id}:{end}[:5m]``   ``pv`` and ``uv``
zset    ``realtime:topn:{type}:{end}``              the item id
string  ``realtime:online:{end}``                   empty
======  ==========================================  ==================
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from footfall import schemas
from footfall.functions.times import (
    SECOND_MS,
    format_local_time,
    parse_local_time,
    to_epoch_ms,
)
from footfall.metrics.windows import window_size_label
from footfall.operators.columns import with_columns_no_pushdown
from footfall.operators.ranking import top_n_per_group
from footfall.settings import DEFAULT_SITE, Site

HASH = "hash"
SORTED_SET = "zset"
STRING = "string"

# Key prefixes read by dashboards, and the key TTL, measured from the last write.
PAGE_VIEW_PREFIX = "realtime:pv:uv:"
RANKING_PREFIX = "realtime:topn:"
ONLINE_PREFIX = "realtime:online:"
TTL_SECONDS = 24 * 60 * 60

_PAGE_VIEW_KEY = (
    rf"^{PAGE_VIEW_PREFIX}[^:]+:[0-9]+:[0-9-]{{10}}_[0-9]{{2}}:[0-9]{{2}}(?::5m)?\z"
)


def page_view_entries(page_views: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build the ``pv`` and ``uv`` hash fields for each item and window.

    Longer windows get a size suffix to avoid a key collision with the one-minute window that ends at the same time.
    """
    suffix = nullif(window_size_label(), lit("1m"))
    key = _key(
        PAGE_VIEW_PREFIX,
        col("cms_type"),
        col("cms_id").cast("string"),
        _format_window_end(site),
        suffix,
    )
    fields = page_views.select(key.alias("store_key"), "pv", "uv").unpivot(
        "store_key", ["pv", "uv"], "name", "value"
    )
    return _to_entries(fields, HASH, col("store_key"), col("name"), "value")


def ranking_entries(rankings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one sorted-set member per ranked item. Each key holds one content type's subset of the overall ranking."""
    key = _key(RANKING_PREFIX, col("cms_type"), _format_window_end(site))
    return _to_entries(
        rankings, SORTED_SET, key, col("cms_id").cast("string"), "access_count"
    )


def online_entries(online: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one string entry per window with the online visitor count."""
    return _to_entries(
        online,
        STRING,
        _key(ONLINE_PREFIX, _format_window_end(site)),
        lit(""),
        "online_count",
    )


def merge_entries(
    existing: DataFrame, updates: DataFrame, is_skewed: Column | None = None
) -> DataFrame:
    """Upsert by key and field. Writing to a key refreshes the TTL of all its entries, including unchanged ones.

    Args:
        is_skewed: Predicate on ``store_key`` for keys that may have too many entries for one task. These are merged
            with splittable joins, and all other keys in a single shuffle. Defaults to treating every key as skewed.
    """
    is_skewed = lit(True) if is_skewed is None else is_skewed
    regular_entries = _merge_regular_keys(
        existing.filter(~is_skewed), updates.filter(~is_skewed)
    )
    return regular_entries.unionByName(
        _merge_skewed_keys(existing.filter(is_skewed), updates.filter(is_skewed))
    )


def filter_unexpired_entries(entries: DataFrame, now_ms: int) -> DataFrame:
    """Return unexpired entries. Entries with a null ``expires_ms`` never expire."""
    return entries.filter(isnull("expires_ms") | (col("expires_ms") > now_ms))


def list_keys(entries: DataFrame, now_ms: int, prefix: str = "") -> DataFrame:
    """List unexpired keys under ``prefix`` with their entry count and remaining TTL (-1 if they never expire)."""
    unexpired = filter_unexpired_entries(entries, now_ms).filter(
        col("store_key").startswith(prefix)
    )
    ttl_seconds = call_function("div", F.max("expires_ms") - now_ms, lit(SECOND_MS))
    return unexpired.groupBy("store_key", "kind").agg(
        count("*").alias("entries"),
        when(bool_or(isnull("expires_ms")), -1)
        .otherwise(ttl_seconds)
        .alias("ttl_seconds"),
    )


def read_page_views(
    entries: DataFrame, now_ms: int, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse unexpired page view hashes into typed rows, skipping malformed keys."""
    is_valid_key = col("store_key").startswith(PAGE_VIEW_PREFIX) & col(
        "store_key"
    ).rlike(_PAGE_VIEW_KEY)
    hashes = (
        filter_unexpired_entries(entries, now_ms)
        .filter((col("kind") == HASH) & is_valid_key)
        .groupBy("store_key")
        .agg(
            *(
                F.max(when(col("field_name") == name, col("amount"))).alias(name)
                for name in ("pv", "uv")
            )
        )
        .withColumn(
            "_parts", split(substr("store_key", lit(len(PAGE_VIEW_PREFIX) + 1)), ":")
        )
    )
    cms_type, cms_id, date_and_hour, minute, suffix = (
        get("_parts", index) for index in range(5)
    )
    parsed = with_columns_no_pushdown(
        hashes,
        cms_type=cms_type,
        cms_id=cms_id.try_cast("long"),
        window_end=_parse_window_end(concat_ws(":", date_and_hour, minute), site),
        window_minutes=when(suffix.isNull(), 1).otherwise(5),
    )
    columns = [
        "store_key",
        "cms_type",
        "cms_id",
        "window_end",
        "window_minutes",
        "pv",
        "uv",
    ]
    return parsed.dropna(subset=["cms_id", "window_end"]).select(columns)


def read_online_counts(
    entries: DataFrame, now_ms: int, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse unexpired online visitor counts into typed rows, skipping malformed keys."""
    is_count = (
        (col("kind") == STRING)
        & (col("field_name") == "")
        & col("store_key").startswith(ONLINE_PREFIX)
    )
    window_end = _parse_window_end(
        substr("store_key", lit(len(ONLINE_PREFIX) + 1)), site
    )
    counts = with_columns_no_pushdown(
        filter_unexpired_entries(entries, now_ms).filter(is_count),
        window_end=window_end,
    )
    return counts.filter(isnotnull("window_end")).select(
        "window_end", col("amount").alias("online_count")
    )


def top_members(entries: DataFrame, now_ms: int, limit: int = 10) -> DataFrame:
    """Return the top members of each unexpired ranking. Ties use reverse lexicographic order, as in Redis."""
    is_ranking = (col("kind") == SORTED_SET) & col("store_key").startswith(
        RANKING_PREFIX
    )
    members = filter_unexpired_entries(entries, now_ms).filter(is_ranking)
    ranked = top_n_per_group(
        members, ["store_key"], [desc("amount"), desc("field_name")], limit
    )
    return ranked.select("store_key", "place", "field_name", "amount")


def _merge_regular_keys(existing: DataFrame, updates: DataFrame) -> DataFrame:
    entries = existing.withColumn("_is_written", lit(False)).unionByName(
        updates.withColumn("_is_written", lit(True))
    )
    is_update = col("_is_written")
    base_window = Window.partitionBy("store_key").orderBy("field_name")
    key_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    field_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    flagged = entries.select(
        "*",
        F.max(when(is_update, col("expires_ms"))).over(key_window).alias("_renewed_ms"),
        F.max(is_update).over(field_window).alias("_has_write"),
    )
    is_replaced = (
        ~is_update
        & col("_has_write")
        & isnotnull("store_key")
        & isnotnull("field_name")
    )
    return _apply_renewed_expiry(flagged.filter(~is_replaced))


def _merge_skewed_keys(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert entries, refreshing the TTL with a join rather than a window so that AQE can split skewed keys."""
    new_expiries = updates.groupBy("store_key").agg(
        F.max("expires_ms").alias("_renewed_ms")
    )
    entries = existing.join(
        updates, ["store_key", "field_name"], "left_anti"
    ).unionByName(updates)
    # AQE only splits a skewed join if both sides read directly from a shuffle. A struct key forces one on new_expiries.
    entries, new_expiries = (
        df.withColumn("_key", struct("store_key")) for df in (entries, new_expiries)
    )
    return _apply_renewed_expiry(
        entries.join(new_expiries.drop("store_key"), "_key", "left")
    )


def _apply_renewed_expiry(entries: DataFrame) -> DataFrame:
    return entries.withColumn("expires_ms", coalesce("_renewed_ms", "expires_ms"))[
        schemas.SERVING_ENTRIES.names
    ]


def _format_window_end(site: Site) -> Column:
    local_minute = substring_index(
        format_local_time(col("window_end"), site.time_zone), ":", 2
    )
    return coalesce(
        replace(local_minute, lit(" "), lit("_")), col("window_end").cast("string")
    )


def _parse_window_end(label: Column, site: Site) -> Column:
    local_time = parse_local_time(
        concat(replace(label, lit("_"), lit(" ")), lit(":00"))
    )
    return when(label.contains("_"), to_epoch_ms(local_time, site.time_zone))


def _key(prefix: str, *parts: Column) -> Column:
    return concat(lit(prefix), concat_ws(":", *parts))


def _to_entries(
    df: DataFrame, kind: str, key: Column, field: Column, value_col: str
) -> DataFrame:
    return df.select(
        key.alias("store_key"),
        field.alias("field_name"),
        lit(kind).alias("kind"),
        col(value_col).alias("amount"),
    )
