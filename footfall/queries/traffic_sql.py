"""DuckDB SQL equivalents of the exact queries in :mod:`footfall.queries.traffic`."""

from footfall.queries.sql_fragments import (
    IS_CONTENT,
    DETAIL_WITH_TIMESTAMP,
    TOTALS,
    TRAFFICS,
    ms_to_local,
    with_region,
)


def _region_field(position: int) -> str:
    return f"coalesce(nullif(nullif(split_part(region, '|', {position}), ''), '0'), '未知')"


SITE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {day} AS log_day, {section} AS cms_type, {TOTALS}
    FROM visit_detail GROUP BY 2, 3 HAVING count(*) > 0"""
    for grain, day, section in (
        ("day_type", "log_day", "coalesce(cms_type, '')"),
        ("day", "log_day", "'*'"),
        ("type", "'*'", "coalesce(cms_type, '')"),
        ("all", "'*'", "'*'"),
    )
)

REGION_DISTRIBUTION = f"""
SELECT *, pv / sum(pv) OVER (PARTITION BY log_day) AS pv_share
FROM (SELECT log_day, coalesce(city, '未知') AS city, {TOTALS} FROM visit_detail GROUP BY 1, 2)"""

PROVIDER_TRAFFIC = f"""
SELECT log_day, {_region_field(1)} AS country, {_region_field(5)} AS provider, {TOTALS}
FROM ({with_region("FROM visit_detail")}) GROUP BY 1, 2, 3"""

REFERRER_HOSTS = f"""
SELECT log_day, host, ends_with('.' || host, '.example.com') AS own_site, {TOTALS}
FROM (
    SELECT *, translate(regexp_extract(coalesce(url, ''), '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM visit_detail)
GROUP BY 1, 2"""

PEAK_BANDWIDTH = f"""
WITH used AS (
    SELECT date, (hour(moment) * 60 + minute(moment)) // 5 AS slot, {TRAFFICS} AS bytes
    FROM ({DETAIL_WITH_TIMESTAMP}) GROUP BY 1, 2),
slots AS (
    SELECT date, slot, coalesce(bytes, 0) AS bytes
    FROM (SELECT date, unnest(range(288)) AS slot FROM (SELECT DISTINCT date FROM used))
    LEFT JOIN used USING (date, slot))
SELECT strftime(date, '%Y%m%d') AS log_day, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS peak_bytes,
    first(printf('%02d:%02d', slot // 12, slot % 12 * 5) ORDER BY bytes DESC, slot) AS peak_slot,
    list(bytes ORDER BY bytes)[274] AS p95_bytes
FROM slots GROUP BY date"""

HOURLY_TRAFFIC_ANOMALIES = f"""
WITH used AS (SELECT date, hour(moment) AS hour_of_day, count(*) AS pv FROM ({DETAIL_WITH_TIMESTAMP}) GROUP BY 1, 2),
hours AS (
    SELECT strftime(date, '%Y%m%d') AS log_day, hour_of_day::INTEGER AS hour_of_day, coalesce(pv, 0) AS pv
    FROM (SELECT date, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT date FROM used))
    LEFT JOIN used USING (date, hour_of_day)),
usual AS (SELECT *, median(pv) OVER (PARTITION BY hour_of_day) AS usual_pv FROM hours),
spreads AS (SELECT *, median(abs(pv - usual_pv)) OVER (PARTITION BY hour_of_day) AS spread FROM usual)
SELECT *, CASE
    WHEN pv > usual_pv + 5 * greatest(spread, 1) THEN 'high'
    WHEN pv < usual_pv - 5 * greatest(spread, 1) THEN 'low'
    ELSE 'normal' END AS verdict
FROM spreads"""

BATCH_STREAM_MERGED_VIEW = f"""
SELECT log_day, cms_type, cms_id, layer, {TOTALS}
FROM (
    SELECT log_day, cms_type, cms_id, ip, traffic, 'batch' AS layer FROM visit_detail
    UNION ALL
    SELECT {ms_to_local("time_ms", "%Y%m%d")} AS event_day, cms_type, cms_id, ip, traffic, 'stream'
    FROM visit_events WHERE time_ms > 0 AND event_day NOT IN (SELECT log_day FROM visit_detail))
WHERE {IS_CONTENT} GROUP BY 1, 2, 3, 4"""
