"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.vec_id, reached FROM reach JOIN links ON links.other = reach.vec_id
    WHERE reached < links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), captures AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM captures
"""
