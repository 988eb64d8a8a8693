SELECT user_type,
       row_number() OVER (PARTITION BY user_type
                          ORDER BY user_id, report_date, signup_country_group, eur_proceeds_d0, eur_proceeds_d8,
                                   eur_proceeds_d100, expected_proceeds_d8, expected_proceeds_d100)::INT AS position,
       user_id, report_date, signup_country_group, COLUMNS('_proceeds_')
FROM $clean_predictions
QUALIFY position <= 30
