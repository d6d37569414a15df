"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 20
"""

REPEATED_LINES = r"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ), numbered AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM numbered
    ), keys AS (
        SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY line_key
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM keyed JOIN keys USING (line_key)
    GROUP BY doc_id
"""
