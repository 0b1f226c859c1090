"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN largest_id END AS refers_to
FROM marked
"""
