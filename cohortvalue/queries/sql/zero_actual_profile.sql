WITH boxed AS (
    SELECT forecast_new AS x, quantile_cont(x, 0.25) OVER () AS low, quantile_cont(x, 0.75) OVER () AS high,
           x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM $comparison_pairs WHERE actual_new = 0
)
SELECT count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, min(low) AS q1, median(x) AS median,
       min(high) AS q3, max(x) AS max, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
