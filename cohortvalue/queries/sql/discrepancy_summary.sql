SELECT measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM unnest(['proceeds_diff', 'proceeds_rel_diff']) AS measures(measure)
LEFT JOIN (
    SELECT unnest(['proceeds_diff', 'proceeds_rel_diff']) AS measure, unnest([proceeds_diff, proceeds_rel_diff]) AS x
    FROM $proceeds_discrepancy_audit
) USING (measure)
GROUP BY ALL
