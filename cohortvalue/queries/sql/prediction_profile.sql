WITH observed AS (
    SELECT user_type,
           unnest(['eur_proceeds_d0', 'eur_proceeds_d8', 'eur_proceeds_d100',
                   'expected_proceeds_d8', 'expected_proceeds_d100']) AS measure,
           unnest([eur_proceeds_d0, eur_proceeds_d8, eur_proceeds_d100,
                   expected_proceeds_d8, expected_proceeds_d100]) AS x
    FROM $clean_predictions
)
SELECT user_type, measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM observed
GROUP BY ALL
