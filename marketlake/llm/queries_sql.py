"""DuckDB equivalents of the queries in :mod:`marketlake.llm.queries` that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' '))
    ) AS shingle
    FROM texts WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""WITH texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS width FROM benchmark WHERE width > 0),
windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(w) - width + 2), lambda i: array_to_string(w[i:i + width - 1], ' '))) AS phrase
    FROM items),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS start, unnest(list_transform(
        range(1, len(w) - width + 2), lambda i: array_to_string(w[i:i + width - 1], ' '))) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(w)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(w)"""
