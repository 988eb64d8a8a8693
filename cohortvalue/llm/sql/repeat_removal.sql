-- What is left of each document without the 400-byte strings that occur twice, by counting every such string.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, place, md5_number(content[place + 1:place + 400]) AS digest
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 399)) AS place FROM texts)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1
), stretches AS (
    -- What lies between the end of one repeated window and the next, or the end of the text.
    SELECT doc_id, place, is_window, lag(place + 400, 1, 0) OVER (PARTITION BY doc_id ORDER BY place) AS resumed
    FROM (SELECT doc_id, place, true AS is_window FROM repeated UNION ALL SELECT doc_id, n_bytes, false FROM texts)
    QUALIFY place > resumed OR resumed = 0
)
SELECT doc_id, n_bytes, (n_bytes - coalesce(sum(place - resumed), 0))::BIGINT AS n_removed,
    count(*) FILTER (is_window) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(content[resumed + 1:place]), '' ORDER BY place), ''))) AS kept_sha256
FROM texts LEFT JOIN stretches USING (doc_id)
GROUP BY doc_id, n_bytes
