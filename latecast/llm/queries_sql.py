"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

BYTE_SHARDS = """
WITH RECURSIVE
bits(value, step, remainder) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT value, step + 1, xor(remainder >> 1, (remainder & 1) * 3988292384)
    FROM bits WHERE step < 8
),
crc AS (SELECT list(remainder ORDER BY value) AS remainders FROM bits WHERE step = 8),
sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size,
        list_transform(
            regexp_extract_all(hex(coalesce(text, '')), '..'),
            lambda digits: ('0x' || digits)::BIGINT
        ) AS bytes
    FROM documents
),
laid AS (
    SELECT doc_id, size,
        xor(4294967295, list_reduce(
            list_prepend(4294967295, bytes),
            lambda state, byte: xor(state >> 8, remainders[(xor(state, byte) & 255) + 1])
        )) AS text_crc32,
        sum(size) OVER (ORDER BY doc_id) - size // 2 AS middle,
        sum(size) OVER () AS total
    FROM sized, crc
),
cut AS (
    SELECT *, len(list_filter(range(1, 8), lambda n: total * n // 8 < middle))::INT AS shard
    FROM laid
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard
FROM cut
"""

EMBEDDING_DEDUP = """
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""
