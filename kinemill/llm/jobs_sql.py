"""DuckDB equivalents of the `jobs` functions that can be expressed in SQL."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT asked.vec_id AS query_id, found.vec_id,
               list_inner_product(asked.vector, found.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
        WHERE asked.vec_id % 20 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 20"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, text FROM documents
    ), items AS MATERIALIZED (
        SELECT row_number() OVER () AS item, * FROM (SELECT DISTINCT item_id, text FROM benchmark)
    ), postings AS MATERIALIZED (
        SELECT doc, doc_id, term, count(*) AS tf
        FROM (SELECT doc, doc_id, {_TERMS_SQL} AS term FROM docs)
        GROUP BY ALL
    ), corpus AS (
        SELECT count(DISTINCT doc) AS doc_count, sum(tf) AS term_count FROM postings
    ), norms AS (
        SELECT doc, 25 + 75 * sum(tf) * doc_count // term_count AS m
        FROM postings, corpus
        GROUP BY doc, doc_count, term_count
    ), weights AS (
        SELECT term, floor(1000 * ln((2 * doc_count + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, corpus
        GROUP BY term, doc_count
    ), scores AS (
        SELECT item, item_id, doc_id,
               sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM (SELECT item, item_id, {_TERMS_SQL} AS term FROM items)
        JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc)
        GROUP BY item, item_id, doc, doc_id
    )
    SELECT item_id,
           (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INTEGER AS rank,
           doc_id, score
    FROM scores
    WHERE score > 0
    QUALIFY rank <= 10"""
