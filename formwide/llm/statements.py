"""Reference DuckDB SQL for the reports with exactly defined results, implemented independently of the operators."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_CASE_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+')"
_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM squeezed
WINDOW equal AS (PARTITION BY text)
"""

REPEATED_PASSAGES = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT removed GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
"""

BENCHMARK_OVERLAPS = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS row_id, doc_id, {_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TOKENS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
words AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT row_id, place,
           list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
),
windows AS (
    SELECT row_id, place, array_to_string(words[1:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
),
hit_words AS (
    SELECT row_id, item_id, unnest(range(place, place + width)) AS place FROM windows JOIN item_windows USING (passage)
),
hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents
),
words AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 4
),
sizes AS (SELECT row_id, count(*) AS n_shingles FROM shingles GROUP BY row_id),
shared AS (
    SELECT a.row_id AS one, b.row_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
),
reached(row_id, reached_id) AS (
    SELECT row_id, doc_id FROM split
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_id
),
components AS (SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM split JOIN components USING (row_id) LEFT JOIN sizes USING (row_id)
"""
