"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.live_jobs`."""

from footfall.queries import parsing_sql
from footfall.queries.dashboards_sql import (
    online_entries,
    page_view_entries,
    ranking_entries,
)
from footfall.queries.live_metrics_sql import hot_content, online_visitors, page_views
from footfall.queries.sql_fragments import (
    IS_INTERNAL,
    IS_IPV4,
    IS_VALID_VISIT,
    VISIT_COLUMNS,
    parse_timestamp_strict,
    local_to_ms,
    ms_to_local,
)

_VISITS = "FROM visits"
_PAGE_VIEW_ENTRIES = (
    f"{page_view_entries(_VISITS, 1)} UNION ALL {page_view_entries(_VISITS, 5)}"
)


def _serving_entries_sql(visits_sql: str, *entry_queries: str) -> str:
    return f"""
    WITH visits AS MATERIALIZED ({visits_sql})
    SELECT *, 86400::BIGINT AS ttl_seconds FROM ({" UNION ALL ".join(entry_queries)})"""


STREAM_CLEAN_JOB = f"SELECT {VISIT_COLUMNS} FROM ({parsing_sql.MIXED_VISITS}) WHERE {IS_VALID_VISIT} AND {IS_IPV4}"

REPUBLISH_DETAIL_JOB = f"""
SELECT ip AS msg_key, url, cms_type, cms_id, traffic, ip, city,
    coalesce({local_to_ms(parse_timestamp_strict("f[7]"))}, 1710086400000) AS time_ms
FROM ({parsing_sql.csv_fields("FROM detail_csv_lines")}) WHERE len(f) >= 6"""

READ_TOPIC_FROM_LATEST = """
SELECT partition_no, offset_no, payload FROM raw_messages
QUALIFY coalesce(offset_no > max(CASE WHEN epoch_us(arrived_at) < 1710081060000000 THEN offset_no END)
    OVER (PARTITION BY partition_no), true)"""

VISIT_QUALITY_GATE = f"""
SELECT partition_no, offset_no,
    CASE WHEN coalesce(url, '') IN ('', '-') THEN 'bad_url'
        WHEN time_ms <= 0 THEN 'bad_time'
        WHEN {IS_INTERNAL} THEN 'internal_ip'
        WHEN NOT {IS_IPV4} THEN 'invalid_ip'
        ELSE 'ok' END AS verdict,
    CASE WHEN verdict <> 'ok' THEN verdict
        WHEN coalesce(cms_type, '') NOT IN ('video', 'code', 'learn', 'article', 'course', 'ceping')
            THEN 'bad_type'
        WHEN cms_id <= 0 THEN 'bad_id'
        ELSE 'ok' END AS strict_verdict
FROM visit_events"""

LAND_VISITS_BY_DAY = f"""
SELECT url, cms_type, cms_id, traffic, ip, city,
    {ms_to_local("time_ms")} AS log_time, {ms_to_local("time_ms", "%Y%m%d")} AS log_day
FROM visit_events WHERE {IS_VALID_VISIT} AND {IS_IPV4}"""

PV_UV_JOB = _serving_entries_sql(parsing_sql.DECODE_VISIT_MESSAGES, _PAGE_VIEW_ENTRIES)

HOT_CONTENT_JOB = _serving_entries_sql(
    parsing_sql.DECODE_VISIT_MESSAGES, ranking_entries(_VISITS)
)

ONLINE_USERS_JOB = _serving_entries_sql(
    parsing_sql.DECODE_VISIT_MESSAGES, online_entries(_VISITS)
)

REALTIME_CHAIN_JOB = _serving_entries_sql(
    STREAM_CLEAN_JOB,
    _PAGE_VIEW_ENTRIES,
    ranking_entries(_VISITS),
    online_entries(_VISITS),
)

STREAM_METRICS_JOB = f"""
WITH visits AS MATERIALIZED ({parsing_sql.DECODE_VISIT_MESSAGES})
SELECT 'pv_uv_1m' AS metric, window_start, window_end, cms_type, cms_id,
    pv AS hits, uv AS visitors, NULL::INTEGER AS rank_num
FROM ({page_views(_VISITS, 1)})
UNION ALL
SELECT 'pv_uv_5m', *, NULL FROM ({page_views(_VISITS, 5)})
UNION ALL
SELECT 'hot', * EXCLUDE (rank_num), NULL, rank_num FROM ({hot_content(_VISITS)})
UNION ALL
SELECT 'online', window_start, window_end, '', 0, NULL, online_count, NULL FROM ({online_visitors(_VISITS)})"""
