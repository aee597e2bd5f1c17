"""Reference DuckDB SQL for validating selected query results against a second engine."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT o.doc_id, other FROM overlapping o
    JOIN sized a ON a.doc_id = o.doc_id JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached r WHERE r.doc_id = sized.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sized.doc_id) AS n_links
FROM sized
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + CAST('0b' || bits[5 * i + 1:5 * i + 5] AS INTEGER)]), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to, true AS digest_matches
FROM hashed
"""
