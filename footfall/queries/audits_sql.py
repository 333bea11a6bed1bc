"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.audits`."""

from footfall.queries import parsing_sql
from footfall.queries.batch_jobs_sql import BACKFILL_REPORTS_JOB, BATCH_ETL_JOB
from footfall.queries.live_metrics_sql import WATERMARKED_EVENTS
from footfall.queries.sql_fragments import (
    IS_INTERNAL,
    IS_IPV4,
    IS_VALID_VISIT,
    ms_to_local,
    parse_server_log_fields,
    assign_windows,
)

BATCH_STREAM_RULE_GAP = f"""
WITH batch AS (SELECT log_day, cms_type, cms_id, count(*) AS hits FROM ({BATCH_ETL_JOB}) GROUP BY ALL),
live AS (
    SELECT {ms_to_local("time_ms", "%Y%m%d")} AS log_day, cms_type, cms_id, count(*) AS hits
    FROM ({parsing_sql.CLEAN_NGINX_LINES}) WHERE {IS_IPV4} GROUP BY ALL)
SELECT log_day, cms_type, cms_id, coalesce(batch.hits, 0) AS batch_hits, coalesce(live.hits, 0) AS stream_hits,
    stream_hits - batch_hits AS gap
FROM batch FULL JOIN live USING (log_day, cms_type, cms_id) WHERE gap <> 0"""

LOG_QUALITY_REPORT = f"""
SELECT log_file, CASE
        WHEN NOT complete THEN 'short'
        WHEN {IS_INTERNAL} THEN 'internal_ip'
        WHEN coalesce(time_ms, 0) <= 0 THEN 'bad_time'
        WHEN url IN ('', '-') THEN 'no_referer'
        WHEN NOT {IS_IPV4} THEN 'invalid_ip'
        ELSE 'ok' END AS outcome,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM ({parse_server_log_fields("FROM access_lines")}) GROUP BY 1, 2"""

MESSAGE_QUALITY_REPORT = f"""
WITH received AS (SELECT msg_format, count(*) AS received FROM ({parsing_sql.DETECT_MESSAGE_FORMATS}) GROUP BY 1),
visits AS (
    SELECT msg_format, count(*) AS cleaned, count(*) FILTER ({IS_VALID_VISIT} AND {IS_IPV4}) AS published
    FROM ({parsing_sql.MIXED_VISITS}) GROUP BY 1)
SELECT msg_format, received, coalesce(cleaned, 0) AS cleaned, coalesce(published, 0) AS published
FROM received LEFT JOIN visits USING (msg_format)"""

STORED_REPORT_DRIFT = f"""
WITH expected AS (FROM ({BACKFILL_REPORTS_JOB}) WHERE log_day IN (SELECT log_day FROM visit_detail)),
tagged AS (
    SELECT report, log_day, 'stored' AS side FROM stored_reports
    UNION ALL SELECT report, log_day, 'distinct' FROM (
        SELECT DISTINCT report, log_day, if(report = 'ip', ip, cms_id::TEXT), if(report = 'video_city', city, NULL)
        FROM stored_reports)
    UNION ALL SELECT report, log_day, 'expected' FROM expected
    UNION ALL SELECT report, log_day, 'matching' FROM (FROM expected INTERSECT FROM stored_reports))
SELECT report, log_day, count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'expected') AS expected_rows, count(*) FILTER (side = 'matching') AS matching_rows,
    CASE WHEN stored_rows > count(*) FILTER (side = 'distinct') THEN 'doubled'
        WHEN stored_rows = 0 THEN 'missing'
        WHEN log_day NOT IN (SELECT log_day FROM visit_detail) THEN 'unbacked'
        WHEN matching_rows < greatest(stored_rows, expected_rows) THEN 'stale'
        ELSE 'ok' END AS verdict
FROM tagged GROUP BY 1, 2"""

DISORDER_TRADEOFF = " UNION ALL ".join(
    f"""
    SELECT {seconds} AS disorder_seconds, count(*) AS visits,
        count(*) FILTER (time_ms < watermark_ms + 5000 - {seconds * 1000}) AS late_visits,
        count(*) FILTER (window_end <= watermark_ms + 5000 - {seconds * 1000}) AS lost_visits
    FROM ({assign_windows(WATERMARKED_EVENTS, 1, 1)})"""
    for seconds in (0, 1, 5, 15, 60, 300, 3600)
)
