"""Reference implementations of selected queries in DuckDB SQL, used to validate their results independently."""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""

WORD_FIGURES = r"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN covered USING (row_no)
"""
