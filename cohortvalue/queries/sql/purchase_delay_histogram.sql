WITH delays AS $purchase_delays,
bins AS (
    SELECT min(delay) AS low, max(delay) - min(delay) AS span, unnest(range(30))::INT AS bin
    FROM delays HAVING count(*) > 0
)
SELECT bin, low + bin * span / 30 AS bin_low, low + (bin + 1) * span / 30 AS bin_high, count(delay) AS n_rows
FROM bins LEFT JOIN delays ON bin = if(span = 0, 0, least(29, 30 * (delay - low) // span))
GROUP BY ALL
