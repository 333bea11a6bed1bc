"""DuckDB SQL fragments shared by the ``*_sql`` modules. They assume the default site, at UTC+8.

The SQL favors clarity over speed and shares no code with the Spark implementation, so the two cross-check each other.
"""

DETAIL_COLUMNS = "url, cms_type, cms_id, traffic, ip, city, log_time, log_day"
VISIT_COLUMNS = "url, cms_type, cms_id, traffic, ip, city, time_ms"

IS_CONTENT = "cms_id > 0 AND cms_type <> ''"
TRAFFICS = "sum(coalesce(traffic, 0))::BIGINT"
TOTALS = f"count(*) AS pv, count(DISTINCT nullif(ip, '')) AS uv, {TRAFFICS} AS traffics"

IS_IPV4 = r"""coalesce(regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
    AND list_max(try_cast(string_split(ip, '.') AS INTEGER[])) <= 255, false)"""

_PRIVATE_PREFIXES = ["10.", "192.168.", *(f"172.{octet}." for octet in range(16, 32))]
IS_INTERNAL = f"""(ip IS NULL OR ip IN ('', '127.0.0.1', '0.0.0.0')
    OR {" OR ".join(f"starts_with(ip, '{prefix}')" for prefix in _PRIVATE_PREFIXES)})"""

IS_VALID_VISIT = f"url NOT IN ('', '-') AND time_ms > 0 AND NOT {IS_INTERNAL}"

_OFFSET_MS = 8 * 60 * 60 * 1000


def parse_integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, or null if invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END)"


def trim_text(expr: str) -> str:
    """Return SQL that strips characters up to U+0020 from both ends of ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split(expr: str, separator: str) -> str:
    """Return SQL that splits ``expr`` on ``separator``, dropping trailing empty fields."""
    return f"string_split(rtrim({expr}, {separator}), {separator})"


def parse_timestamp_strict(expr: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null unless it round-trips exactly through ``pattern``."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"(CASE WHEN isfinite({parsed}) AND strftime({parsed}, '{pattern}') = {expr} THEN {parsed} END)"


def local_to_ms(timestamp: str) -> str:
    """Return SQL that converts a local timestamp to epoch milliseconds."""
    return f"(epoch_ms({timestamp}) - {_OFFSET_MS})"


def ms_to_local(time_ms: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that formats epoch milliseconds as a local time string."""
    return f"strftime(epoch_ms({time_ms} + {_OFFSET_MS}), '{pattern}')"


def parse_server_log_fields(lines_sql: str) -> str:
    """Return SQL that adds ``complete``, ``ip``, ``traffic_text``, ``url`` and ``time_ms`` to each server log line."""
    local_timestamp = parse_timestamp_strict("t[4]", "[%d/%b/%Y:%H:%M:%S")
    return rf"""
    SELECT * EXCLUDE (t), len(t) >= 12 AS complete, t[1] AS ip, t[10] AS traffic_text,
        replace(t[12], '"', '') AS url,
        CASE WHEN regexp_full_match(t[5], '[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\]') THEN epoch_ms({local_timestamp})
            - (t[5][1] || '1')::BIGINT * (t[5][2:3]::BIGINT * 60 + t[5][4:5]::BIGINT) * 60000 END AS time_ms
    FROM (SELECT *, {split("line", "' '")} AS t FROM ({lines_sql}))"""


def with_path_segments(requests_sql: str) -> str:
    """Return SQL that adds the path segments ``s`` after the site prefix and flags ``oversized`` article IDs."""
    url_path = r"regexp_extract(url, '(?s)http://www\.example\.com/(.*)', 1)"
    digits = "regexp_extract(s[2], '^[0-9]+')"
    return f"""
    SELECT *, try_cast({digits} AS BIGINT) AS article_id,
        coalesce(s[1] = 'article' AND {digits} <> '' AND article_id IS NULL, false) AS oversized
    FROM (SELECT *, {split(url_path, "'/'")} AS s FROM ({requests_sql}))"""


def classify_content_strict(requests_sql: str) -> str:
    """Return SQL that adds ``cms_type`` and ``cms_id`` using the batch rules."""
    return f"""
    SELECT * EXCLUDE (s, article_id, oversized),
        CASE WHEN len(s) < 2 THEN '' WHEN NOT oversized THEN s[1] END AS cms_type,
        CASE WHEN NOT oversized THEN coalesce(CASE
            WHEN s[1] IN ('video', 'code', 'learn') THEN {parse_integer("s[2]")}
            WHEN s[1] = 'article' THEN article_id END, 0) END AS cms_id
    FROM ({with_path_segments(requests_sql)})"""


def classify_content_lenient(requests_sql: str) -> str:
    """Return SQL that adds ``cms_type`` and ``cms_id`` using the streaming rules."""
    return f"""
    SELECT * EXCLUDE (s, article_id, oversized), CASE WHEN oversized THEN '' ELSE s[1] END AS cms_type,
        coalesce(CASE
            WHEN s[1] IN ('video', 'code', 'learn') THEN {parse_integer("regexp_extract(s[2], '^[^?#]*')")}
            WHEN s[1] = 'article' THEN article_id END, 0) AS cms_id
    FROM ({with_path_segments(requests_sql)})"""


def with_region(requests_sql: str) -> str:
    """Return SQL that adds the ``region`` record for each request's IP address, or null if no range matches."""
    ip_number = " + ".join(
        f"split_part(ip, '.', {i})::BIGINT * {256 ** (4 - i)}" for i in range(1, 5)
    )
    return f"""
    SELECT r.* EXCLUDE (ip_number), CASE WHEN r.ip_number <= g.end_ip THEN g.region END AS region
    FROM (SELECT *, CASE WHEN {IS_IPV4} THEN {ip_number} ELSE -1 END AS ip_number FROM ({requests_sql})) r
    ASOF LEFT JOIN ip_ranges g ON r.ip_number >= g.start_ip"""


def with_city(requests_sql: str) -> str:
    """Return SQL that adds ``city`` by IP lookup. The input must not already have that column."""
    return f"""
    SELECT * EXCLUDE (region, place), CASE
        WHEN place IS NULL OR len(place) < 4 THEN '未知'
        WHEN place[3] NOT IN ('', '0') THEN place[3]
        WHEN place[4] NOT IN ('', '0') THEN place[4]
        ELSE place[1] END AS city
    FROM (SELECT *, {split("region", "'|'")} AS place FROM ({with_region(requests_sql)}))"""


def assign_windows(visits_sql: str, window_minutes: int, slide_minutes: int) -> str:
    """Return SQL that expands each timestamped visit into one row per window containing it."""
    return f"""
    SELECT * EXCLUDE (back), (time_ms // {slide_minutes * 60000} - back) * {slide_minutes * 60000} AS window_start,
        window_start + {window_minutes * 60000} AS window_end
    FROM (SELECT *, unnest(range({window_minutes // slide_minutes})) AS back FROM ({visits_sql}) WHERE time_ms > 0)"""


# Detail rows with a valid timestamp in 1971 or later, parsed into ``moment`` and ``date``.
DETAIL_WITH_TIMESTAMP = f"""
SELECT *, moment::DATE AS date FROM (SELECT *, {parse_timestamp_strict("log_time")} AS moment FROM visit_detail)
WHERE year(moment) >= 1971"""
