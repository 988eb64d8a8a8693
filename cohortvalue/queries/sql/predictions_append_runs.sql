SELECT inference_date, predicted_at, user_type,
       dense_rank() OVER (PARTITION BY inference_date ORDER BY predicted_at)::INT AS run_number,
       count(*) AS n_rows, count(user_id) AS n_users, min(expected_proceeds_d8) AS min_expected_d8,
       avg(expected_proceeds_d8) AS mean_expected_d8, max(expected_proceeds_d8) AS max_expected_d8
FROM $clean_predictions
GROUP BY inference_date, predicted_at, user_type
