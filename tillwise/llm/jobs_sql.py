"""Brute-force DuckDB reference implementations of the corpus audits, used in tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"""regexp_extract_all(
    {_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_AUDIT = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_PLAIN_WORDS} AS w, least(len(w), 10) AS n
    FROM benchmark),
windows AS (
    SELECT item, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)])
        AS words
    FROM items WHERE n > 0),
numbered AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS w
    FROM numbered),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + n)) AS place
    FROM (
        SELECT *, array_to_string(w[:n], ' ') AS words FROM ahead, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (n, words))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

SUBSTRING_DEDUP_AUDIT = f"""
WITH numbered AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i, len(w) AS n
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM numbered),
judged AS (
    SELECT *, i + 12 <= n AND min(doc_id) OVER (PARTITION BY words) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

LINE_DEDUP_AUDIT = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
        AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
