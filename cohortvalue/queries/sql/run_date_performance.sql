WITH levels AS (
    SELECT *, unnest(['date', 'channel', 'country_group']) AS level,
           unnest(['all', channel_group, signup_country_group]) AS group_value
    FROM $clean_predictions
), totals AS (
    SELECT level, inference_date, group_value, count(user_id) AS total_users,
           coalesce(sum(eur_marketing_spend), 0) AS total_spend, coalesce(sum(COLUMNS('_proceeds_')), 0)
    FROM levels WHERE group_value IS NOT NULL GROUP BY ALL
)
SELECT level, inference_date, group_value,
       row_number() OVER (PARTITION BY level, inference_date
                          ORDER BY expected_proceeds_d100 DESC, group_value)::INT AS position,
       * EXCLUDE (level, inference_date, group_value),
       if(total_spend = 0, 0, expected_proceeds_d8 / total_spend) AS exp_roi_d8,
       if(total_spend = 0, 0, expected_proceeds_d100 / total_spend) AS exp_roi_d100,
       if(total_spend = 0, 0, eur_proceeds_d8 / total_spend) AS actual_roi_d8,
       if(total_spend = 0, 0, eur_proceeds_d100 / total_spend) AS actual_roi_d100,
       total_spend / greatest(total_users, 1) AS cpa
FROM totals
