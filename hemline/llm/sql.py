"""Brute-force DuckDB reference implementations of two of the queries, used in tests."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query.vector, other.vector)]), 0) AS score
    FROM vectors AS query
    JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT
        doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM shared
    JOIN sizes AS one ON one.doc_id = source
    JOIN sizes AS other ON other.doc_id = target
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
