"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.audience` that have exact results."""

from footfall.queries.reports_sql import TOP_VIDEOS
from footfall.queries.sql_fragments import IS_CONTENT, DETAIL_WITH_TIMESTAMP, TRAFFICS

_REQUESTS = f"SELECT * FROM ({DETAIL_WITH_TIMESTAMP}) WHERE ip <> ''"
_ACTIVE_DATES = f"SELECT ip, date, min(date) OVER (PARTITION BY ip) AS first_date FROM ({_REQUESTS}) GROUP BY 1, 2"

VISITOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        moment - lag(moment) OVER (PARTITION BY ip ORDER BY moment) > INTERVAL 1800 SECOND, true) AS opens
    FROM ({_REQUESTS}))
SELECT ip, min(log_time) AS start_time, max(log_time) AS end_time,
    date_diff('second', min(moment), max(moment)) AS duration_s, count(*) AS hits,
    count(DISTINCT (cms_type, cms_id)) FILTER ({IS_CONTENT}) AS item_count, {TRAFFICS} AS traffics
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY moment) AS visit FROM marked)
GROUP BY ip, visit"""

VISITOR_RETENTION = f"""
SELECT *, visitors / cohort_size AS retention FROM (
    SELECT *, first(visitors) OVER (PARTITION BY cohort_day ORDER BY day_offset) AS cohort_size FROM (
        SELECT strftime(first_date, '%Y%m%d') AS cohort_day, (date - first_date)::INTEGER AS day_offset,
            count(*) AS visitors
        FROM ({_ACTIVE_DATES}) GROUP BY 1, 2))"""

ROLLING_WEEKLY_VISITORS = f"""
WITH active AS ({_ACTIVE_DATES})
SELECT strftime(today, '%Y%m%d') AS log_day, count(*) FILTER (date = today) AS daily_uv,
    count(*) FILTER (first_date = today) AS new_uv, count(DISTINCT ip) AS weekly_uv
FROM (SELECT DISTINCT date AS today FROM active) JOIN active ON date BETWEEN today - 6 AND today
GROUP BY today"""

LEARNING_FUNNEL = f"""
WITH steps AS (SELECT * FROM ({_REQUESTS}) WHERE cms_id > 0),
opened AS (SELECT date, ip, min(moment) AS opened_at FROM steps WHERE cms_type = 'learn' GROUP BY 1, 2),
watched AS (
    SELECT date, ip, min(moment) AS watched_at FROM steps JOIN opened USING (date, ip)
    WHERE cms_type = 'video' AND moment > opened_at GROUP BY 1, 2),
practised AS (
    SELECT date, ip, min(moment) AS practised_at FROM steps JOIN watched USING (date, ip)
    WHERE cms_type = 'code' AND moment > watched_at GROUP BY 1, 2)
SELECT strftime(date, '%Y%m%d') AS log_day, count(*) AS opened, count(watched_at) AS watched,
    count(practised_at) AS practised
FROM opened LEFT JOIN watched USING (date, ip) LEFT JOIN practised USING (date, ip) GROUP BY date"""

CONTENT_TRANSITIONS = f"""
SELECT *, moves / sum(moves) OVER (PARTITION BY from_type, from_id) AS share FROM (
    SELECT from_type, from_id, cms_type AS to_type, cms_id AS to_id, count(*) AS moves
    FROM (
        SELECT *, lag(cms_type) OVER path AS from_type, lag(cms_id) OVER path AS from_id,
            moment - lag(moment) OVER path AS pause
        FROM ({_REQUESTS}) WHERE {IS_CONTENT}
        WINDOW path AS (PARTITION BY ip ORDER BY moment, cms_type, cms_id))
    WHERE pause <= INTERVAL 1800 SECOND AND (from_type <> cms_type OR from_id <> cms_id) GROUP BY ALL)"""

TOP_VIDEO_CO_VISITS = f"""
WITH viewers AS (
    SELECT DISTINCT log_day, cms_id AS video_id, ip
    FROM visit_detail JOIN ({TOP_VIDEOS}) USING (log_day, cms_id) WHERE cms_type = 'video' AND ip <> ''),
shared AS (
    SELECT log_day, video_id, cms_type, cms_id, count(DISTINCT ip) AS shared_visitors
    FROM viewers JOIN visit_detail USING (log_day, ip)
    WHERE {IS_CONTENT} AND (cms_type <> 'video' OR cms_id <> video_id) GROUP BY ALL)
SELECT log_day, video_id, row_number() OVER (
        PARTITION BY log_day, video_id ORDER BY shared_visitors DESC, cms_type, cms_id)::INTEGER AS place,
    cms_type, cms_id, shared_visitors
FROM shared QUALIFY place <= 5"""

CONTENT_TRACKS = f"""
WITH RECURSIVE moves AS (
    SELECT {{'cms_type': from_type, 'cms_id': from_id}} AS a, {{'cms_type': to_type, 'cms_id': to_id}} AS b, moves
    FROM ({CONTENT_TRANSITIONS})),
weights AS (
    SELECT a, b, sum(moves) AS weight FROM (FROM moves UNION ALL SELECT b, a, moves FROM moves) GROUP BY a, b),
links AS MATERIALIZED (
    SELECT a, b FROM weights
    QUALIFY weight >= 2
        AND weight * 10 >= greatest(sum(weight) OVER (PARTITION BY a), sum(weight) OVER (PARTITION BY b))),
reached(item, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT item, b FROM reached JOIN links ON other = a)
SELECT item.cms_type, item.cms_id, min(other).cms_type AS track_type, min(other).cms_id AS track_id,
    count(*) AS track_size
FROM reached GROUP BY item"""
