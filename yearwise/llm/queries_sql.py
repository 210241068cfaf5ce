"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

import string

_FOLDED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACE = r"\x20\x09-\x0D"
_PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _word_windows_sql(table: str, key: str, separators: str, length: int) -> str:
    """Build SQL for sliding windows of up to ``length`` ``words``, with position ``place`` and the text's ``n_words``."""
    return f"""
    SELECT {key}, place, n_words, list(word) OVER onward AS words
    FROM (SELECT {key}, line, len(split) AS n_words, unnest(split) AS word, generate_subscripts(split, 1) AS place
          FROM (SELECT {key}, row_number() OVER () AS line, regexp_extract_all({_FOLDED}, '[^{separators}]+') AS split
                FROM {table}))
    WINDOW onward AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"""


SUFFIX_ARRAY_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, start, md5_number(data[start : start + 399]) AS content
    FROM (SELECT doc_id, data, unnest(range(1, n_bytes - 398)) AS start FROM texts)),
stops AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL SELECT doc_id, n_bytes + 1 FROM texts),
gaps AS (SELECT *, coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 400, 1) AS free_from FROM stops)
SELECT doc_id, n_bytes,
       (n_bytes - sum(greatest(start - free_from, 0)))::BIGINT AS n_removed,
       count(*) FILTER (start <= n_bytes AND (free_from < start OR free_from = 1)) AS n_spans,
       sha256(unhex(string_agg(if(free_from < start, hex(data[free_from : start - 1]), ''), '' ORDER BY start)))
           AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id, n_bytes
"""

LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS text, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)),
keyed AS (SELECT *, regexp_replace({_FOLDED}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS key FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DEDUP = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, words FROM ({_word_windows_sql("documents", "doc_id", _SPACE, 5)})
    WHERE len(words) = 5 OR place = 1),
sizes AS (SELECT doc_id, count(words) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (words)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

DECONTAMINATION = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, words FROM ({_word_windows_sql("benchmark", "item_id", _PUNCTUATION, 10)})
    WHERE len(words) = 10 OR place = 1),
ahead AS ({_word_windows_sql("documents", "doc_id", _PUNCTUATION, 10)}),
stretches AS (
    SELECT doc_id, place, words[1 : length] AS words FROM ahead, (SELECT DISTINCT len(words) AS length FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(place, place + len(words))) AS hit FROM stretches JOIN windows USING (words))
SELECT doc_id, coalesce(max(n_words), 0) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM ahead) USING (doc_id)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
