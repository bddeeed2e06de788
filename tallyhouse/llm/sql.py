"""DuckDB reference queries for testing the corpus jobs whose reports can be expressed in SQL."""

from __future__ import annotations

import string

_LOWERCASE_TEXT_SQL = f"translate(ifnull(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(size: int) -> str:
    """Build SQL for the ``size``-grams of ``words``. A shorter, non-empty list yields one n-gram."""
    n_windows = f"if(len(words) = 0, 0, greatest(len(words) - {size - 1}, 1))"
    return f"[array_to_string(words[i : i + {size - 1}], ' ') FOR i IN generate_series(1, {n_windows})]"


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_word_windows_sql(4)}) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents)
),
held AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

BENCHMARK_HITS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents
),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size, unnest({_word_windows_sql(10)}) AS phrase
    FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM benchmark)
),
ahead AS (
    SELECT doc_id, place, list(word) OVER ten AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
phrases AS (
    SELECT doc_id, place, size, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(place, place + size)) AS place
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
