"""Brute-force DuckDB reference queries that define the expected results of the exact queries."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM worded
), runs AS (
    SELECT doc_id, total, place,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE place = 0 OR place + 3 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable asked JOIN usable other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""
