"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark))
    WHERE size > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
                 unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
          FROM docs, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, phrase))
SELECT doc_id, any_value(n) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)"""
