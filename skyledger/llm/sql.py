"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BEST_MATCHING_DOCUMENTS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text, row_number() OVER () AS row_no FROM documents
    UNION ALL
    SELECT true, item_id, text, row_number() OVER () FROM (SELECT DISTINCT item_id, text FROM benchmark)
), terms AS (
    SELECT is_item, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id, row_no, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, row_no, term
), corpus AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS total FROM postings
), scores AS (
    SELECT item.id AS item_id, postings.id AS doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // total))))::BIGINT AS score,
        item.row_no AS item_no
    FROM terms AS item JOIN postings USING (term), corpus
    WHERE item.is_item
    GROUP BY item.id, item.row_no, postings.id, postings.row_no
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
