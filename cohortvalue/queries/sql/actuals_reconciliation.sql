WITH compared AS (
    SELECT unnest(['proceeds', 'spend', 'signups']) AS measure, unnest([actual_new, spend_new, signups_new]) AS n,
           unnest([actual_prod, spend_prod, signups_prod]) AS p
    FROM $comparison_pairs
)
SELECT measure, count(compared.measure) AS n_rows, avg(abs(n - p)) AS mean_diff, max(abs(n - p)) AS max_diff,
       count(*) FILTER (if(p = 0, n <> 0, abs(n - p) / abs(p) * 100 > 1)) AS n_significant,
       100 * n_significant / nullif(n_rows, 0) AS significant_pct
FROM unnest(['proceeds', 'spend', 'signups']) AS measures(measure) LEFT JOIN compared USING (measure)
GROUP BY measure
