-- Each document's counts and verdict. Its repeats are the runs of equal words between the text and each shift of it.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT *, lag(word) OVER in_text AS previous, lead(word) OVER in_text AS next
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), run_starts AS (
    SELECT doc_id, a.place, b.place - a.place AS shift FROM words a JOIN words b USING (doc_id, word)
    WHERE a.place < b.place AND a.previous IS DISTINCT FROM b.previous AND a.next = b.next
), run_ends AS (
    SELECT doc_id, a.place, b.place - a.place AS shift FROM words a JOIN words b USING (doc_id, word)
    WHERE a.place < b.place AND a.previous = b.previous AND a.next IS DISTINCT FROM b.next
), repeats AS (
    SELECT doc_id, unnest([s.place, s.place + shift]) AS place, e.place - s.place + 1 AS size
    FROM run_starts s ASOF JOIN (SELECT doc_id AS end_doc, shift AS end_shift, place FROM run_ends) e
        ON doc_id = end_doc AND shift = end_shift AND s.place <= e.place
    UNION ALL
    SELECT doc_id, place, 1 FROM words QUALIFY count(*) OVER (PARTITION BY doc_id, word) > 1
), covered AS (
    SELECT doc_id, length(word) AS chars, size,
        max(place + size) FILTER (size >= 8) OVER so_far > place AS in_window,
        max(place + size) FILTER (size >= 5) OVER so_far > place AS in_repeat
    FROM words LEFT JOIN (SELECT doc_id, place, max(size) AS size FROM repeats GROUP BY ALL) USING (doc_id, place)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), totals AS (
    SELECT doc_id, sum(chars) AS chars, count(*) FILTER (in_window) AS in_windows,
        sum(chars) FILTER (in_repeat) / sum(chars) AS fraction, max(size) AS longest
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_windows, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND coalesce(fraction, 0) <= 0.3 AND coalesce(longest, 0) <= 250 AS kept,
    coalesce(fraction, 0) AS covered_fraction, coalesce(longest, 0) AS longest_repeat
FROM split LEFT JOIN totals USING (doc_id)
