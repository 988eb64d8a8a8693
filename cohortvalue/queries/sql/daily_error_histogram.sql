WITH bounded AS (
    SELECT *, min(x) OVER same_day AS low, max(x) OVER same_day - low AS span
    FROM $trial_errors WINDOW same_day AS (PARTITION BY inference_date)
), binned AS (
    SELECT *, if(span = 0, 0, least(49, floor(50 * (x - low) / span + 1e-9)))::INT AS bin FROM bounded
)
SELECT inference_date, bin, low + bin * span / 50 AS bin_low, low + (bin + 1) * span / 50 AS bin_high,
       count(*) AS n_rows
FROM binned
GROUP BY ALL
