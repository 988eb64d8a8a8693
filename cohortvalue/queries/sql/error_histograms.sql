WITH observed AS (
    SELECT unnest(['abs_error_new', 'abs_error_prod', 'pct_error_new', 'pct_error_prod',
                   'zero_actual_forecast']) AS series,
           unnest([abs_error_new, abs_error_prod, pct_error_new, pct_error_prod,
                   if(actual_new = 0, forecast_new, NULL)]) AS raw
    FROM $comparison_pairs
    UNION ALL
    SELECT unnest(['proceeds_diff', 'proceeds_rel_diff']), unnest([proceeds_diff, proceeds_rel_diff])
    FROM $proceeds_discrepancy_audit
), clipped AS (
    SELECT series,
           CASE WHEN series = 'zero_actual_forecast' THEN raw
                WHEN series LIKE 'pct%' OR series = 'proceeds_rel_diff' THEN greatest(0, least(raw, 100))
                ELSE least(raw, quantile_cont(raw, 0.95) OVER (PARTITION BY series)) END AS x
    FROM observed WHERE raw IS NOT NULL
), bounds AS (
    SELECT series, min(x) AS low, max(x) - min(x) AS span FROM clipped GROUP BY ALL
), counts AS (
    SELECT series, if(span = 0, 0, least(49, floor(50 * (x - low) / span + 1e-9)))::INT AS bin, count(*) AS n
    FROM clipped JOIN bounds USING (series) GROUP BY ALL
)
SELECT series, bin, low + bin * span / 50 AS bin_low, low + (bin + 1) * span / 50 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN counts USING (series, bin)
