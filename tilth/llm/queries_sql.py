"""DuckDB reference SQL for the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1] FOR i IN range(32)], ''
       ) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

# Exact search: the ground truth for measuring recall. Results of the approximate graph search may differ.
EXACT_NEIGHBOURS = """
SELECT query.vec_id AS query_id, other.vec_id,
       list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings AS query JOIN embeddings AS other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5
"""
