"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.dashboards`."""

from footfall.queries.live_metrics_sql import (
    EVENTS,
    hot_content,
    online_visitors,
    page_views,
)
from footfall.queries.sql_fragments import (
    parse_timestamp_strict,
    local_to_ms,
    ms_to_local,
)

_WINDOW_END_LABEL = ms_to_local("window_end", "%Y-%m-%d_%H:%M")
_NOW_MS = 1710091800000
_UNEXPIRED_ENTRIES = (
    f"serving_entries WHERE (expires_ms IS NULL OR expires_ms > {_NOW_MS})"
)


def page_view_entries(visits_sql: str, minutes: int) -> str:
    """Build SQL for the page view and unique visitor hash entries of one window size."""
    suffix = "" if minutes == 1 else f":{minutes}m"
    return f"""
    SELECT 'realtime:pv:uv:' || cms_type || ':' || cms_id || ':' || {_WINDOW_END_LABEL} || '{suffix}' AS store_key,
        unnest(['pv', 'uv']) AS field_name, 'hash' AS kind, unnest([pv, uv]) AS amount
    FROM ({page_views(visits_sql, minutes)})"""


def ranking_entries(visits_sql: str) -> str:
    """Build SQL for the sorted-set entries that hold the top-N content rankings."""
    return f"""
    SELECT 'realtime:topn:' || cms_type || ':' || {_WINDOW_END_LABEL} AS store_key, cms_id::VARCHAR AS field_name,
        'zset' AS kind, access_count AS amount
    FROM ({hot_content(visits_sql)})"""


def online_entries(visits_sql: str) -> str:
    """Build SQL for the string entries that hold the online visitor counts."""
    return f"""
    SELECT 'realtime:online:' || {_WINDOW_END_LABEL} AS store_key, '' AS field_name, 'string' AS kind, online_count AS amount
    FROM ({online_visitors(visits_sql)})"""


LATEST_PV_UV = f"""
SELECT row_number() OVER (ORDER BY window_end DESC, window_start, cms_type, cms_id)::INTEGER AS place, *
FROM ({page_views(EVENTS, 1)} UNION ALL {page_views(EVENTS, 5)}) QUALIFY place <= 20"""

HOT_CONTENT_HISTORY = f"""
SELECT row_number() OVER (ORDER BY window_end DESC, rank_num) AS place, * FROM ({hot_content(EVENTS)})"""

ONLINE_TREND = f"""
SELECT row_number() OVER (ORDER BY window_end DESC)::INTEGER AS place, window_end, online_count
FROM ({online_visitors(EVENTS)}) QUALIFY place <= 60"""

SERVING_KEY_LISTING = f"""
SELECT store_key, kind, count(*) AS entries,
    CASE WHEN count(expires_ms) < count(*) THEN -1 ELSE (max(expires_ms) - {_NOW_MS}) // 1000 END AS ttl_seconds
FROM {_UNEXPIRED_ENTRIES} AND starts_with(store_key, 'realtime:') GROUP BY store_key, kind"""

SERVING_PV_UV_LOOKUP = f"""
SELECT * FROM (
    SELECT store_key, part.cms_type, try_cast(part.cms_id AS BIGINT) AS cms_id,
        {local_to_ms(parse_timestamp_strict("part.ending", "%Y-%m-%d_%H:%M"))} AS window_end,
        CASE WHEN part.suffix = ':5m' THEN 5 ELSE 1 END AS window_minutes,
        max(amount) FILTER (field_name = 'pv') AS pv, max(amount) FILTER (field_name = 'uv') AS uv
    FROM (
        SELECT *, regexp_extract(store_key, '^realtime:pv:uv:([^:]+):([0-9]+):(.{{16}})(:5m)?$',
            ['cms_type', 'cms_id', 'ending', 'suffix']) AS part
        FROM {_UNEXPIRED_ENTRIES} AND kind = 'hash')
    GROUP BY ALL)
WHERE cms_id IS NOT NULL AND window_end IS NOT NULL"""

SERVING_ONLINE_LOOKUP = f"""
SELECT {local_to_ms(parse_timestamp_strict("store_key", "realtime:online:%Y-%m-%d_%H:%M"))} AS window_end, amount AS online_count
FROM {_UNEXPIRED_ENTRIES} AND kind = 'string' AND field_name = '' AND window_end IS NOT NULL"""

SERVING_TOP_MEMBERS = f"""
SELECT store_key,
    row_number() OVER (PARTITION BY store_key ORDER BY amount DESC, field_name DESC)::INTEGER AS place,
    field_name, amount
FROM {_UNEXPIRED_ENTRIES} AND kind = 'zset' AND starts_with(store_key, 'realtime:topn:') QUALIFY place <= 10"""

SERVING_UPSERT = f"""
WITH present AS (SELECT floor(epoch_us(max(arrived_at)) / 1000)::BIGINT AS now_ms FROM visit_events),
written AS (
    {page_view_entries(EVENTS, 1)} UNION ALL {ranking_entries(EVENTS)} UNION ALL {online_entries(EVENTS)}),
merged AS (
    SELECT store_key, field_name, coalesce(w.kind, s.kind) AS kind, coalesce(w.amount, s.amount) AS amount,
        CASE WHEN store_key IN (SELECT store_key FROM written) THEN (FROM present) + 86400000
            ELSE s.expires_ms END AS expires_ms
    FROM written w FULL JOIN serving_entries s USING (store_key, field_name))
SELECT * FROM merged WHERE NOT coalesce(expires_ms <= (FROM present), false)"""
