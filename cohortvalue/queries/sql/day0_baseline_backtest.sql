SELECT (SELECT max(inference_date) FROM $recent_day0_payers) AS inference_date,
       (SELECT count(*) FROM $recent_day0_payers WHERE age BETWEEN 101 AND 465) AS n_train,
       count(*) AS n_cohort, count(expected_proceeds_d100 - eur_proceeds_d100) AS n_scored,
       avg((expected_proceeds_d100 - eur_proceeds_d100) ** 2) AS mse_model,
       avg((calculated_d100 - eur_proceeds_d100) ** 2) FILTER (expected_proceeds_d100 IS NOT NULL) AS mse_ratio
FROM $product_ratio_baseline
