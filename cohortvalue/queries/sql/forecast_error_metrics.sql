WITH errors AS (
    SELECT *, expected_proceeds_d8 - eur_proceeds_d8 AS e, if(e IS NULL, NULL, eur_proceeds_d8) AS a
    FROM $clean_predictions
)
SELECT inference_date, user_type, count(e) AS n_scored, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN n_scored < 2 THEN NULL WHEN min(a) = max(a) THEN (mae = 0)::DOUBLE
            ELSE 1 - avg(e * e) / var_pop(a) END AS r2,
       avg(e) AS mean_error, median(e) AS median_error
FROM errors
GROUP BY inference_date, user_type
