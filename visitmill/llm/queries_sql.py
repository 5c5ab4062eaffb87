"""DuckDB equivalents of the queries in :mod:`visitmill.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

EXACT_DEDUP = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW equal AS (PARTITION BY spaced)"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

# The license scan columns that depend only on the three base license names.
LICENSE_NAMES = rf"""
WITH worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, place,
           CASE WHEN word = 'mit' AND lead(word) OVER along = 'license' THEN 'mit'
                WHEN word = 'apache' AND lead(word) OVER along = 'license' THEN 'apache'
                WHEN word = 'general' AND lead(word) OVER along = 'public' AND lead(word, 2) OVER along = 'license'
                THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id"""
