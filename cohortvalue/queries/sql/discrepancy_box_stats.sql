WITH boxed AS (
    SELECT channel_group, proceeds_rel_diff AS x,
           quantile_cont(x, 0.25) OVER channel AS q1, quantile_cont(x, 0.75) OVER channel AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM $proceeds_discrepancy_audit
    WHERE channel_group IS NOT NULL
    WINDOW channel AS (PARTITION BY channel_group)
)
SELECT channel_group, count(*) AS n_rows, q1, median(x) AS median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
