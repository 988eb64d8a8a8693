WITH observed AS (
    SELECT grain, unnest(['actual_roi', 'pred_roi_new', 'pred_roi_prod']) AS series,
           unnest([actual_roi, pred_roi_new, pred_roi_prod]) AS raw
    FROM $verdicts
), clipped AS (
    SELECT grain, series, greatest(-2, least(raw, 2)) AS x FROM observed WHERE raw IS NOT NULL
), bounds AS (
    SELECT grain, series, min(x) AS low, max(x) - min(x) AS span FROM clipped GROUP BY ALL
), counts AS (
    SELECT grain, series, if(span = 0, 0, least(49, floor(50 * (x - low) / span + 1e-9)))::INT AS bin, count(*) AS n
    FROM clipped JOIN bounds USING (grain, series) GROUP BY ALL
)
SELECT grain, series, bin, low + bin * span / 50 AS bin_low, low + (bin + 1) * span / 50 AS bin_high,
       coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN counts USING (grain, series, bin)
