"""DuckDB SQL equivalents of the queries in :mod:`footfall.queries.parsing`."""

from footfall.queries.sql_fragments import (
    IS_INTERNAL,
    IS_VALID_VISIT,
    VISIT_COLUMNS,
    classify_content_lenient,
    classify_content_strict,
    parse_timestamp_strict,
    parse_integer,
    local_to_ms,
    parse_server_log_fields,
    split,
    trim_text,
    with_city,
    with_region,
)

WEB_SERVER_LINES = "SELECT line FROM access_lines WHERE log_type = 'nginx'"

# DuckDB accepts trailing commas in JSON, so explicitly reject any that occur outside string literals.
_IS_STRICT_JSON = r"""json_valid(line)
    AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[}\]]')"""


def _messages_sql(table_name: str) -> str:
    return f"""
    SELECT partition_no, offset_no, floor(epoch_us(arrived_at) / 1000)::BIGINT AS fallback_ms, line, CASE
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN starts_with(line, '{{') THEN 'json'
        WHEN contains(line, ' - - [') AND contains(line, 'HTTP/') THEN 'nginx'
        WHEN len(string_split(line, chr(9))) > 3 THEN 'tsv'
        ELSE 'csv' END AS msg_format
    FROM (SELECT *, {trim_text("payload")} AS line FROM {table_name})"""


def raw_messages(msg_format: str) -> str:
    """Build SQL that selects the raw topic's trimmed messages in the given format."""
    return f"SELECT * FROM ({_messages_sql('raw_messages')}) WHERE msg_format = '{msg_format}'"


def server_visits(lines_sql: str) -> str:
    """Build SQL that parses server log lines into visits using the streaming rules."""
    filtered_sql = f"""
    SELECT url, coalesce({parse_integer("traffic_text")}, 0) AS traffic, ip, time_ms
    FROM ({parse_server_log_fields(lines_sql)}) WHERE complete AND {IS_VALID_VISIT}"""
    return f"SELECT {VISIT_COLUMNS} FROM ({with_city(classify_content_lenient(filtered_sql))})"


def tab_visits(lines_sql: str) -> str:
    """Build SQL that parses tab-separated lines into visits. The input must have a ``fallback_ms`` column."""
    filtered_sql = f"""
    SELECT f[2] AS url, coalesce({parse_integer("f[3]")}, 0) AS traffic, f[4] AS ip,
        coalesce({local_to_ms(parse_timestamp_strict("f[1]"))}, fallback_ms) AS time_ms
    FROM (SELECT {split("line", "chr(9)")} AS f, fallback_ms FROM ({lines_sql}))
    WHERE len(f) >= 4 AND url NOT IN ('', '-') AND NOT {IS_INTERNAL}"""
    return f"SELECT {VISIT_COLUMNS} FROM ({with_city(classify_content_lenient(filtered_sql))})"


def csv_fields(lines_sql: str) -> str:
    """Build SQL that splits CSV lines into a list ``f`` of trimmed fields and adds the first six as typed columns."""
    return f"""
    SELECT *, f[1] AS url, f[2] AS cms_type, coalesce({parse_integer("f[3]")}, 0) AS cms_id,
        coalesce({parse_integer("f[4]")}, 0) AS traffic, f[5] AS ip, f[6] AS city
    FROM (SELECT *, [{trim_text("field")} FOR field IN string_split(line, ',')] AS f FROM ({lines_sql}))"""


def _json_visits_sql(table_name: str) -> str:
    def extract_string(key: str) -> str:
        reverse_index = f"list_position(list_reverse(json_keys(doc)), '{key}')"
        return f"(list_reverse(json_extract(doc, '$.*'))[{reverse_index}] ->> '$')"

    def extract_integer(key: str) -> str:
        return f"CASE WHEN {extract_string(key)} IS NULL THEN 0 ELSE {parse_integer(extract_string(key))} END"

    return f"""
    SELECT * FROM (
        SELECT partition_no, offset_no, {extract_string("url")} AS url, {extract_string("cmsType")} AS cms_type,
            {extract_integer("cmsId")} AS cms_id, {extract_integer("traffic")} AS traffic, {extract_string("ip")} AS ip,
            {extract_string("city")} AS city, {extract_integer("time")} AS time_ms
        FROM (SELECT *, CASE WHEN msg_format = 'json' AND {_IS_STRICT_JSON} THEN line END AS doc
              FROM ({_messages_sql(table_name)})))
    WHERE {IS_VALID_VISIT} AND cms_id IS NOT NULL AND traffic IS NOT NULL"""


_URLS = "SELECT string_split(line, chr(9))[2] AS url FROM formatted_lines WHERE url IS NOT NULL"
_ADDRESSES = "SELECT string_split(line, chr(9))[4] AS ip FROM formatted_lines WHERE ip IS NOT NULL"

CLASSIFY_CONTENT_STRICT = classify_content_strict(_URLS)

CLASSIFY_CONTENT_LENIENT = classify_content_lenient(_URLS)

IP_REGION_LOOKUP = with_city(_ADDRESSES)

IP_FULL_REGION = (
    f"SELECT ip, coalesce(region, '') AS region FROM ({with_region(_ADDRESSES)})"
)

DETECT_MESSAGE_FORMATS = (
    f"SELECT partition_no, offset_no, msg_format FROM ({_messages_sql('raw_messages')})"
)

CLEAN_NGINX_LINES = server_visits(WEB_SERVER_LINES)

CLEAN_TSV_LINES = tab_visits(
    "SELECT line, 1710086400000 AS fallback_ms FROM formatted_lines"
)

CLEAN_CSV_MESSAGES = f"""
SELECT partition_no, offset_no, {VISIT_COLUMNS}
FROM (SELECT *, coalesce({parse_integer("f[7]")}, fallback_ms) AS time_ms FROM ({csv_fields(raw_messages("csv"))}))
WHERE len(f) >= 7 AND url <> '' AND cms_type <> '' AND NOT {IS_INTERNAL}"""

CLEAN_JSON_MESSAGES = _json_visits_sql("raw_messages")

MIXED_VISITS = f"""
SELECT 'nginx' AS msg_format, * FROM ({server_visits(raw_messages("nginx"))})
UNION ALL SELECT 'tsv', * FROM ({tab_visits(raw_messages("tsv"))})
UNION ALL SELECT 'csv', {VISIT_COLUMNS} FROM ({CLEAN_CSV_MESSAGES})
UNION ALL SELECT 'json', {VISIT_COLUMNS} FROM ({CLEAN_JSON_MESSAGES})"""

DECODE_VISIT_MESSAGES = f"""
SELECT * REPLACE (coalesce(cms_type, '') AS cms_type, coalesce(city, '') AS city)
FROM ({_json_visits_sql("visit_messages")})
UNION ALL
SELECT partition_no, offset_no, {VISIT_COLUMNS}
FROM (
    SELECT *, coalesce(
        CASE WHEN contains(f[7], '-') THEN {local_to_ms(parse_timestamp_strict("f[7]"))} ELSE {parse_integer("f[7]")} END,
        fallback_ms) AS time_ms
    FROM ({csv_fields(_messages_sql("visit_messages"))}))
WHERE msg_format <> 'json' AND len(f) >= 7 AND {IS_VALID_VISIT}"""
