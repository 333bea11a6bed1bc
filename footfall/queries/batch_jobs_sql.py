"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.batch_jobs`."""

from footfall.queries.parsing_sql import WEB_SERVER_LINES
from footfall.queries.sql_fragments import (
    DETAIL_COLUMNS,
    IS_CONTENT,
    IS_IPV4,
    DETAIL_WITH_TIMESTAMP,
    TOTALS,
    TRAFFICS,
    classify_content_strict,
    parse_integer,
    ms_to_local,
    parse_server_log_fields,
    split,
    with_city,
)


def _load_detail_sql(lines_sql: str) -> str:
    parsed_sql = f"""
    SELECT f[1] AS log_time, f[2] AS url, {parse_integer("f[3]")} AS traffic, f[4] AS ip,
        replace(left(f[1], 10), '-', '') AS log_day
    FROM (SELECT {split("line", "chr(9)")} AS f FROM ({lines_sql}))
    WHERE len(f) >= 4 AND length(log_time) >= 10 AND traffic IS NOT NULL"""
    return f"SELECT {DETAIL_COLUMNS} FROM ({with_city(classify_content_strict(parsed_sql))}) WHERE cms_id IS NOT NULL"


def _refresh_reports_sql(
    detail_sql: str, days: str = "SELECT log_day FROM detail"
) -> str:
    return f"""
    WITH detail AS ({detail_sql}),
    counted AS (SELECT * FROM detail WHERE cms_id <> 0 AND log_day IN ({days})),
    amounts AS (
        SELECT cms_type AS report, log_day, cms_id, NULL AS city, NULL AS ip, count(*) AS amount
        FROM counted WHERE cms_type IN ('video', 'article', 'code') GROUP BY 1, 2, 3
        UNION ALL
        SELECT 'video_traffic', log_day, cms_id, NULL, NULL, {TRAFFICS}
        FROM counted WHERE cms_type = 'video' GROUP BY 2, 3
        UNION ALL
        SELECT 'video_city', log_day, cms_id, coalesce(city, '未知'), NULL, count(*)
        FROM counted WHERE cms_type = 'video' GROUP BY 2, 3, 4
        UNION ALL
        SELECT 'ip', log_day, NULL, NULL, ip, count(*) FROM counted WHERE ip IS NOT NULL GROUP BY 2, 5),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY report, log_day, city ORDER BY amount DESC, cms_id, ip) AS place
        FROM amounts)
    SELECT * EXCLUDE (place), CASE WHEN report = 'video_city' THEN place::INTEGER END AS times_rank
    FROM ranked WHERE place <= CASE WHEN report = 'video_city' THEN 3 ELSE 10 END
    UNION ALL
    SELECT * FROM stored_reports WHERE log_day NOT IN ({days})"""


FORMAT_LOG_JOB = f"""
SELECT {ms_to_local("coalesce(time_ms, 0)")} AS log_time, url, traffic_text AS traffic, ip
FROM ({parse_server_log_fields(WEB_SERVER_LINES)}) WHERE complete AND ip <> '10.100.0.1' AND url <> '-'"""

DETAIL_LOAD_JOB = _load_detail_sql("SELECT line FROM formatted_lines")

BATCH_ETL_JOB = _load_detail_sql(
    f"SELECT concat_ws(chr(9), log_time, url, traffic, ip) AS line FROM ({FORMAT_LOG_JOB})"
)

RELOAD_DETAIL_DAYS = f"""
WITH delivered AS ({DETAIL_LOAD_JOB})
SELECT * FROM delivered
UNION ALL
SELECT {DETAIL_COLUMNS} FROM visit_detail WHERE log_day NOT IN (SELECT log_day FROM delivered)"""

_EXPORT_LINE_PATTERN = ",".join(['("[^"]*"|[^",]*)'] * 7)

RESTORE_DETAIL_CSV = f"""
SELECT f[1] AS url, f[2] AS cms_type, {parse_integer("f[3]")} AS cms_id, {parse_integer("f[4]")} AS traffic,
    f[5] AS ip, f[6] AS city, f[7] AS log_time, log_day
FROM (
    SELECT log_day, [trim(field, '"') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^",]*)', 1)] AS f
    FROM detail_csv_lines WHERE regexp_full_match(line, '{_EXPORT_LINE_PATTERN}'))
WHERE cms_id IS NOT NULL AND traffic IS NOT NULL"""

DAILY_REPORTS_JOB = _refresh_reports_sql("FROM visit_detail", days="'20240310'")

BACKFILL_REPORTS_JOB = _refresh_reports_sql("FROM visit_detail")

NIGHTLY_BATCH_JOB = _refresh_reports_sql(BATCH_ETL_JOB)

REFRESH_DETAIL_REGIONS = f"""
SELECT {DETAIL_COLUMNS}, city IS DISTINCT FROM stored_city AS changed
FROM ({with_city("SELECT * EXCLUDE (city), city AS stored_city FROM visit_detail")})"""

MASK_DETAIL = f"""
SELECT * REPLACE (
    regexp_extract(url, '^[^?#]*') AS url,
    CASE WHEN {IS_IPV4} THEN regexp_replace(ip, '[0-9]+$', '0') WHEN ip IS NOT NULL THEN '' END AS ip)
FROM visit_detail"""

CONTENT_TIME_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, left(log_time, {prefix_length}) AS period_label, cms_type, cms_id, {TOTALS}
    FROM ({DETAIL_WITH_TIMESTAMP}) WHERE {IS_CONTENT} GROUP BY 2, 3, 4"""
    for grain, prefix_length in (("minute", 16), ("hour", 13), ("day", 10))
)
