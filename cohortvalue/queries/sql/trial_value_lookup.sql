WITH means AS $trial_conversion_values
SELECT user_id, t.product_name, t.signup_country_group, coalesce(c.level, p.level, g.level) AS value_source,
       coalesce(c.mean_d8, p.mean_d8, g.mean_d8) AS conversion_value
FROM $grouped_signups t
LEFT JOIN means c ON c.product_name = t.product_name AND c.signup_country_group = t.signup_country_group
LEFT JOIN means p ON p.level = 'product' AND p.product_name = t.product_name
JOIN means g ON g.level = 'global'
WHERE user_type = 'trial' AND report_date = '2025-01-01'
