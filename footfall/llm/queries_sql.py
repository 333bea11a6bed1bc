"""DuckDB reference queries that the tests compare against. Only columns expressible in SQL are covered."""

URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path,
       (SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
FROM parts
"""

QUALITY_MEASUREMENTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT row_no, first_word
    FROM (SELECT row_no, unnest([{first_word: i, words: words[i:i + 7]} FOR i IN range(1, len(words) - 6)],
                                max_depth := 2) FROM split)
    QUALIFY count(*) OVER (PARTITION BY row_no, words) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word) AS n_words
    FROM (SELECT row_no, unnest(range(first_word, first_word + 8)) AS word FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""
