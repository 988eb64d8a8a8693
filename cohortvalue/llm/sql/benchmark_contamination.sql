-- The words of each document that lie in a 10-word window of a benchmark item, by comparing every window.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, row_number() OVER () AS number,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM texts
), words AS (
    SELECT doc_id, item_id, number, n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM split WHERE item_id IS NOT NULL AND n_words > 0
), windows AS (
    SELECT doc_id, item_id, place, width, string_agg(word, ' ') OVER ahead AS phrase
    FROM words JOIN widths ON item_id IS NULL OR width = least(n_words, 10)
    WINDOW ahead AS (PARTITION BY number, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.place, found.place + found.width)) AS place
    FROM windows found JOIN windows wanted USING (phrase)
    WHERE found.item_id IS NULL AND wanted.item_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE split.item_id IS NULL
GROUP BY doc_id, n_words
