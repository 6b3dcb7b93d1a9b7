"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_ngrams_sql(n: int) -> str:
    """Build a subquery of each word position in ``docs`` and the n-gram starting there, truncated at document end."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING"
    return f"""(
        SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start {frame}) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs))"""


BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT doc_id, start, ahead[:width] AS phrase
    FROM {_word_ngrams_sql(13)} JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, ahead AS shingle FROM {_word_ngrams_sql(4)} WHERE len(ahead) = 4 OR start = 1),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest,
        split_part(split_part(rest, '#', 1), '?', 1) AS place,
        translate(split_part(place, '/', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        place[length(host) + 1:] AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1"""

WORD_STATISTICS = rf"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, text, {_WORDS} AS words FROM documents),
triples AS (
    SELECT number, start, [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] AS triple
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW ahead AS (PARTITION BY number ORDER BY start)),
repeated AS (SELECT number, start FROM triples QUALIFY count(*) OVER (PARTITION BY number, triple) > 1),
covered AS (
    SELECT number, count(DISTINCT place) AS n
    FROM (SELECT number, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY number),
lines AS (
    SELECT number, count(*) - count(DISTINCT line) AS n
    FROM (SELECT number, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (number) LEFT JOIN lines USING (number)"""

# Water-filling: sources hit their caps in order of cap / weight. The final share per unit of weight is the maximum
# over all prefixes of that order.
SOURCE_TARGETS = f"""
WITH docs AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source),
shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS share
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares))::DOUBLE AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source"""
