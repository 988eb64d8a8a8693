-- Signed day-8 errors of stored trial forecasts.
SELECT inference_date, expected_proceeds_d8 - eur_proceeds_d8 AS x
FROM $clean_predictions
WHERE user_type = 'trial' AND x IS NOT NULL
