SELECT user_id, user_type, product_name, signup_country_group, expected_proceeds_d8, expected_proceeds_d100
FROM $base_rates_per_run
WHERE run_date = '2025-01-01'
