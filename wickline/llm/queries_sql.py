"""DuckDB reference queries for the tests, covering the parts of the corpus query results expressible in plain SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(expr: str) -> str:
    return rf"regexp_extract_all(coalesce({expr}, ''), '[^\x20\x09-\x0D]+')"


# Sorted by cap / weight, the clamped sources form a prefix. The correct prefix length maximizes the water level.
MIX_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len({_words("text")}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (2 * sum(source_size) OVER rest - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""

RULE_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_words("text")} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: len({_words("line")}) > 0) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three
    FROM split
), repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
"""

# DuckDB has no built-in CRC-32, so compute it bitwise.
_DOC_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda c: [ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_words(_lower("text"))}, ' end')) AS token
    FROM (SELECT *, {_DOC_ID_CRC32} % 7 = 2 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS c, sum(c) OVER ()::BIGINT AS n, count_if(c > 0) OVER () AS v
    FROM tokens GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known, n AS train_tokens,
       fsum(log10((c + 1) / (n + v + 1))) AS base_score
FROM tokens JOIN counts USING (token) GROUP BY ALL
"""

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL
"""

VERBATIM_LEAKS = """
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id)::INT AS n_leaks
FROM documents LEFT JOIN benchmark ON contains(documents.text, benchmark.text) GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM (SELECT doc_id, {_words(_lower("text"))} AS words FROM documents) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""
