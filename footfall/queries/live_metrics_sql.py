"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.live_metrics` that have exact results."""

from footfall.queries.sql_fragments import (
    IS_CONTENT,
    TOTALS,
    TRAFFICS,
    assign_windows,
    with_city,
)

EVENTS = "FROM visit_events"


def page_views(visits_sql: str, minutes: int) -> str:
    """Build SQL that counts page views and unique visitors per item and tumbling window."""
    return f"""
    SELECT window_start, window_end, cms_type, cms_id, count(*) AS pv, count(DISTINCT nullif(ip, '')) AS uv
    FROM ({assign_windows(visits_sql, minutes, minutes)}) WHERE {IS_CONTENT} GROUP BY ALL"""


def content_hits(visits_sql: str) -> str:
    """Build SQL that counts hits per item and sliding window."""
    return f"""
    SELECT window_start, window_end, cms_type, cms_id, count(*) AS access_count
    FROM ({assign_windows(visits_sql, 5, 1)}) WHERE {IS_CONTENT} GROUP BY ALL"""


def hot_content(visits_sql: str) -> str:
    """Build SQL that selects the top ten items by hits in each sliding window."""
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY window_end ORDER BY access_count DESC, cms_type, cms_id)::INTEGER AS rank_num
    FROM ({content_hits(visits_sql)}) QUALIFY rank_num <= 10"""


def online_visitors(visits_sql: str, minutes: int = 5) -> str:
    """Build SQL that counts unique visitors in windows that slide every minute."""
    return f"""
    SELECT window_start, window_end, count(DISTINCT ip) AS online_count
    FROM ({assign_windows(visits_sql, minutes, 1)}) WHERE ip <> '' GROUP BY ALL"""


STREAM_PV_UV_1M = page_views(EVENTS, 1)

STREAM_PV_UV_5M = page_views(EVENTS, 5)

STREAM_SLIDING_CONTENT_COUNTS = content_hits(EVENTS)

STREAM_HOT_CONTENT = hot_content(EVENTS)

STREAM_ONLINE_USERS = online_visitors(EVENTS)

STREAM_ACTIVE_USERS = online_visitors(EVENTS, minutes=1)

STREAM_REGION_ACTIVITY = f"""
SELECT window_start, window_end, city, {TOTALS}
FROM ({assign_windows(with_city("SELECT ip, traffic, time_ms FROM visit_events WHERE ip <> ''"), 5, 5)})
GROUP BY ALL"""

STREAM_ONLINE_SPELLS = f"""
WITH moments AS (
    SELECT ip, time_ms, count(*) AS hits, sum(traffic) AS traffic,
        coalesce(time_ms - lag(time_ms) OVER (PARTITION BY ip ORDER BY time_ms) > 300000, true) AS opens
    FROM visit_events WHERE time_ms > 0 AND ip <> '' GROUP BY ip, time_ms)
SELECT ip, min(time_ms) AS start_ms, max(time_ms) + 300000 AS end_ms, sum(hits)::BIGINT AS hits,
    {TRAFFICS} AS traffics
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY time_ms) AS spell FROM moments)
GROUP BY ip, spell"""

STREAM_BURST_ALERTS = f"""
SELECT window_start, window_end, ip, count(*) AS hits, {TRAFFICS} AS traffics,
    sum(count(*)) OVER (PARTITION BY window_end)::BIGINT AS site_hits
FROM ({assign_windows(EVENTS, 1, 1)}) WHERE ip <> '' GROUP BY 1, 2, 3 QUALIFY hits >= 20"""

WATERMARKED_EVENTS = """
SELECT *, max(time_ms) OVER (
    PARTITION BY partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) - 5000 AS watermark_ms
FROM visit_events"""

LATE_VISITS = f"""
SELECT partition_no, offset_no, time_ms, watermark_ms, watermark_ms - time_ms AS late_ms,
    count(*) FILTER (window_end <= watermark_ms)::INTEGER AS lost_windows
FROM ({assign_windows(WATERMARKED_EVENTS, 5, 1)}) WHERE time_ms < watermark_ms GROUP BY ALL"""

STREAM_COUNTS_AFTER_LATENESS = f"""
SELECT window_start, window_end, cms_type, cms_id,
    count(*) FILTER (watermark_ms IS NULL OR window_end > watermark_ms) AS access_count,
    count(*) FILTER (window_end <= watermark_ms) AS lost_count
FROM ({assign_windows(WATERMARKED_EVENTS, 5, 1)}) WHERE {IS_CONTENT} GROUP BY ALL"""
