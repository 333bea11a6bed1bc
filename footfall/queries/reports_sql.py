"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.reports`."""

from footfall.queries.sql_fragments import TRAFFICS, parse_timestamp_strict

_VIDEO_REQUESTS = "visit_detail WHERE cms_type = 'video' AND cms_id <> 0"


def _daily_top_n_sql(totals_sql: str, order_by: str) -> str:
    return f"SELECT * FROM ({totals_sql}) QUALIFY row_number() OVER (PARTITION BY log_day ORDER BY {order_by}) <= 10"


def _content_counts_sql(cms_type: str) -> str:
    return f"SELECT log_day, cms_id, times FROM ({CONTENT_COUNTS}) WHERE cms_type = '{cms_type}'"


CONTENT_COUNTS = """
SELECT log_day, cms_type, cms_id, count(*) AS times FROM visit_detail
WHERE cms_type IN ('video', 'article', 'code') AND cms_id <> 0 GROUP BY ALL"""

REGION_VIDEO_COUNTS = f"""
SELECT log_day, coalesce(city, '未知') AS city, cms_id, count(*) AS times FROM {_VIDEO_REQUESTS} GROUP BY ALL"""

VIDEO_TRAFFIC = f"SELECT log_day, cms_id, {TRAFFICS} AS traffics FROM {_VIDEO_REQUESTS} GROUP BY ALL"

IP_COUNTS = """
SELECT log_day, ip, count(*) AS times FROM visit_detail WHERE cms_id <> 0 AND ip IS NOT NULL GROUP BY ALL"""

TOP_VIDEOS = _daily_top_n_sql(_content_counts_sql("video"), "times DESC, cms_id")

TOP_ARTICLES = _daily_top_n_sql(_content_counts_sql("article"), "times DESC, cms_id")

TOP_CODE = _daily_top_n_sql(_content_counts_sql("code"), "times DESC, cms_id")

TOP_VIDEOS_BY_TRAFFIC = _daily_top_n_sql(VIDEO_TRAFFIC, "traffics DESC, cms_id")

TOP_IPS = _daily_top_n_sql(IP_COUNTS, "times DESC, ip")

TOP_VIDEOS_BY_REGION = f"""
SELECT log_day, cms_id, city, times,
    row_number() OVER (PARTITION BY log_day, city ORDER BY times DESC, cms_id)::INTEGER AS times_rank
FROM ({REGION_VIDEO_COUNTS}) QUALIFY times_rank <= 3"""

VIDEO_LEADERBOARD = f"""
SELECT board, row_number() OVER (PARTITION BY board ORDER BY amount DESC, cms_id)::INTEGER AS place,
    cms_id, amount
FROM (
    SELECT 'times' AS board, cms_id, count(*) AS amount FROM {_VIDEO_REQUESTS} GROUP BY cms_id
    UNION ALL
    SELECT 'traffics', cms_id, {TRAFFICS} FROM {_VIDEO_REQUESTS} GROUP BY cms_id)
QUALIFY place <= 20"""

VIDEO_RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *, {parse_timestamp_strict("log_day", "%Y%m%d")}::DATE AS date,
        row_number() OVER (PARTITION BY log_day ORDER BY times DESC, cms_id)::INTEGER AS times_rank
    FROM ({_content_counts_sql("video")}))
SELECT today.log_day, today.cms_id, today.times, today.times_rank,
    coalesce(earlier.times, 0) AS prev_times, earlier.times_rank AS prev_rank
FROM ranked today LEFT JOIN ranked earlier ON earlier.cms_id = today.cms_id AND earlier.date = today.date - 1
WHERE today.date IS NOT NULL AND today.times_rank <= 10"""

READ_STORED_REPORT = """
SELECT * FROM stored_reports WHERE log_day = '20240310' AND report IN ('video', 'video_city')"""
