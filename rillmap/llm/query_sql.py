"""Queries restated plainly in DuckDB's SQL, over views named after the tables. The tests hold both forms equal."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following FROM worded)
    WHERE following IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, size AS n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
originals AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""
