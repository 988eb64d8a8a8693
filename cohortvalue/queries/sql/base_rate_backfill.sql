SELECT run_date AS inference_date, user_type, count(*) AS n_rows,
       coalesce(sum(eur_proceeds_d8), 0) AS eur_proceeds_d8, coalesce(sum(eur_proceeds_d100), 0) AS eur_proceeds_d100,
       coalesce(sum(expected_proceeds_d8), 0) AS expected_proceeds_d8,
       coalesce(sum(expected_proceeds_d100), 0) AS expected_proceeds_d100
FROM $base_rates_per_run
GROUP BY ALL
