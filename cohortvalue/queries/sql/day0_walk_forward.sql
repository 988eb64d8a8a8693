SELECT run_date AS inference_date, user_id, product_name, signup_country_group, ratio_source, eur_proceeds_d8,
       d100_to_d8_ratio, expected_proceeds_d8, expected_proceeds_d100
FROM $day0_forecasts_per_run
