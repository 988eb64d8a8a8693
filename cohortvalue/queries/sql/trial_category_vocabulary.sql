WITH observed AS (
    SELECT unnest(['channel_group', 'marketing_network_id', 'target_market', 'signup_country_group',
                   'signup_client_platform', 'plan_tier']) AS feature,
           unnest([channel_group, marketing_network_id, target_market, signup_country_group,
                   signup_client_platform, plan_tier]) AS category
    FROM $training_trials
)
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS position,
       count(*) AS n_rows, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_fill
FROM observed
WHERE category IS NOT NULL
GROUP BY feature, category
