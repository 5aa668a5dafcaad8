"""Brute-force DuckDB reference queries for embedding and document near-duplicate detection."""

_CONNECTED_COMPONENTS_SQL = """
reach (node, other) AS (
    SELECT node, node FROM links
    UNION
    SELECT links.node, reach.other FROM links JOIN reach ON links.other = reach.node
),
components AS (SELECT node, min(other) AS lowest FROM reach GROUP BY node)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       coalesce(lowest, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY node, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       coalesce(lowest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN components ON node = doc_id"""
