"""DuckDB reference queries for the two near-duplicate jobs. They compare all pairs, so use them on small tables."""

_CONNECTED_COMPONENTS_SQL = """
reached(id, via) AS (
    SELECT id, id FROM nodes
    UNION SELECT id, other FROM reached JOIN links ON via = one
), components AS (
    SELECT id, min(via) AS component_id FROM reached GROUP BY id
)"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT id, concat_ws(
        ' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own, lead(word, 4) OVER own
    ) AS shingle
    FROM placed WINDOW own AS (PARTITION BY id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
), nodes AS (
    SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS size FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
), {_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), {_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
