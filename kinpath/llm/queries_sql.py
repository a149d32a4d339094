"""DuckDB reference implementations of the queries, where the result is expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

from kinpath.llm.url_filter import SUSPECT_WORDS


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_NORMALIZED_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NUMBERED_ROWS_CTE = "numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, text FROM documents)"

CONTAMINATION = f"""
WITH {_NUMBERED_ROWS_CTE},
texts AS (SELECT n, doc_id, {_NORMALIZED_WORDS} AS words FROM numbered),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT n, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT n, item_id, unnest(range(place, place + size)) AS word
        FROM runs JOIN windows USING (size, run))
    GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.n = hits.n
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE {_NUMBERED_ROWS_CTE},
sets AS MATERIALIZED (
    SELECT n, doc_id, list_distinct([array_to_string(words[i:i + 1], ' ')
        FOR i IN range(1, len(words) + (len(words) = 1)::INT)]) AS shingles
    FROM (SELECT *, regexp_extract_all({_ascii_lower_sql("text")}, {_NON_WHITESPACE_PATTERN}) AS words FROM numbered)),
members AS (SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.n AS one, b.n AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.n, b.n, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(n, other) AS (
    SELECT n, n FROM sets
    UNION SELECT n, links.other FROM reached JOIN links ON reached.other = links.one),
components AS (
    SELECT reached.n, min(doc_id) AS component_id
    FROM reached JOIN sets ON reached.other = sets.n GROUP BY reached.n)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (n)
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(['{ascii_uppercase}234567'[('0b' || bits[i:i + 4])::INT + 1]
        FOR i IN range(1, 160, 5)], '') AS payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
blocklist AS (
    SELECT DISTINCT host AS domain FROM urls
    WHERE list_has_any(regexp_extract_all(host, '[a-z]+'), {list(SUSPECT_WORDS)})),
fitted AS (
    SELECT *,
        (SELECT arg_max(rules, length(domain || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS best,
        (SELECT arg_max(domain, length(domain)) FROM blocklist
            WHERE ends_with('.' || host, '.' || domain)) AS listed
    FROM urls)
SELECT page_id, host, path, best.domain || best.prefix AS rule,
    coalesce(best.verdict, IF(listed IS NULL, 'allow', 'block')) AS verdict,
    IF(best IS NULL, listed, NULL) AS listed_host
FROM fitted
"""

QUALITY_MEASURES = f"""
WITH {_NUMBERED_ROWS_CTE},
texts AS MATERIALIZED (
    SELECT n, doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_NON_WHITESPACE_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})]
            AS lines
    FROM numbered),
windows AS (
    SELECT n, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM texts),
repeated AS (SELECT n, place FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1),
covered AS (
    SELECT n, count(DISTINCT word) AS n_covered
    FROM (SELECT n, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
"""

BASE_LICENSE_PHRASES = f"""
WITH {_NUMBERED_ROWS_CTE},
texts AS MATERIALIZED (SELECT n, doc_id, {_NORMALIZED_WORDS} AS words FROM numbered),
phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']), ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT n, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM texts, phrases)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (n) GROUP BY n, doc_id, len(words)
"""
