"""DuckDB SQL reference implementations of some reports in `hourcast.llm.queries`. Tests compare the two results."""

from __future__ import annotations

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id,
           strlen(payload) >= 100 AND first_id < page_id AS repeats
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(repeats, 'revisit', 'response') AS record_type, if(repeats, first_id, NULL) AS refers_to,
       url, 'GET' AS method, 200 AS status
FROM payloads
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - width + 2)) AS item_start FROM items WHERE width > 0),
windows AS (SELECT * EXCLUDE (words), words[item_start:item_start + width - 1] AS run FROM item_starts),
doc_starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM docs, (SELECT DISTINCT width FROM windows)
),
found AS (
    SELECT *, start - row_number() OVER (PARTITION BY doc_id, item_id, start - item_start ORDER BY start) AS stretch
    FROM (SELECT doc_id, start, words[start:start + width - 1] AS run FROM doc_starts) JOIN windows USING (run)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(min(start), max(start + width))) AS word,
           max(start + width) - min(start) AS length
    FROM found GROUP BY doc_id, item_id, start - item_start, stretch
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated, coalesce(max(length), 0) AS longest_match
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM docs WHERE len(words) > 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""

BOILERPLATE_LINES = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
spread AS (SELECT bare, bare != '' AND count(DISTINCT source) >= 10 AS goes FROM lines GROUP BY bare)
SELECT doc_id, count(place) AS n_lines, count(*) FILTER (goes) AS n_removed,
       if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''), NULL) AS text
FROM split LEFT JOIN (FROM lines JOIN spread USING (bare)) USING (doc_id) GROUP BY doc_id
"""
