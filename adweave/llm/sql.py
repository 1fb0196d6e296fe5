"""DuckDB SQL reference implementation of the benchmark overlap report as a plain word n-gram join, used by the tests."""

import string

from adweave.llm.columns import LOWERCASE_WORD_PATTERN

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, '{LOWERCASE_WORD_PATTERN}')"
_WINDOWS = (
    "list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
phrases AS (SELECT item_id, size, unnest({_WINDOWS}) AS phrase FROM items WHERE size > 0),
windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start, unnest({_WINDOWS}) AS phrase
    FROM docs, (SELECT DISTINCT size FROM phrases)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(docs.words) AS n_words, coalesce(hits.words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
