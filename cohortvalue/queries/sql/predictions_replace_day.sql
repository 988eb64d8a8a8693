SELECT inference_date, predicted_at, user_id, user_type, adgroup_id, eur_proceeds_d8, expected_proceeds_d8,
       expected_proceeds_d100
FROM $clean_predictions
QUALIFY predicted_at = max(predicted_at) OVER (PARTITION BY inference_date)
