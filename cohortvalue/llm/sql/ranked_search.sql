-- The ten best documents for each benchmark item by BM25 in whole numbers, by scoring every document that matches.
WITH terms AS (
    SELECT doc_id, item_id, item,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM (
        SELECT doc_id, NULL AS item_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, item_id, row_number() OVER (), text FROM benchmark
    )
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n_own
    FROM terms WHERE item IS NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term, 25 + 75 * n_own * n_documents // n_terms AS m,
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
        weight * (1000000000 * tf // (1000 * tf + 8 * m)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item, item_id, impacts.doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE item IS NOT NULL GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
