"""Brute-force reference queries in DuckDB SQL, for results that plain SQL can express."""

_FOLDED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BENCHMARK_WORDS = (
    rf"regexp_extract_all({_FOLDED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT
    doc_id,
    max(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept,
    sha256(folded) AS text_sha256,
    2 * max(doc_id) OVER equal > min(doc_id) OVER () + max(doc_id) OVER () AS in_history
FROM (SELECT doc_id, {_FOLDED_TEXT} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, words, least(len(words), 13) AS width
    FROM (SELECT item_id, {_BENCHMARK_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
),
patterns AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS passage
    FROM items
),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM passages JOIN patterns USING (passage)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
