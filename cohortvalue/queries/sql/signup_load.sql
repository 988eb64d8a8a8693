SELECT user_id, report_date, signup_country, us_state, signup_country_group, eur_proceeds_d8 FROM $grouped_signups
