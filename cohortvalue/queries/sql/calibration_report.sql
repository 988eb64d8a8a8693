WITH totals AS (
    SELECT horizon, channel_group, user_type,
           coalesce(sum(if(horizon = 8, eur_proceeds_d8, eur_proceeds_d100)), 0) AS actual_proceeds,
           coalesce(sum(if(horizon = 8, expected_proceeds_d8, expected_proceeds_d100)), 0) AS expected_proceeds
    FROM (SELECT *, unnest([8, 100]) AS horizon FROM $clean_predictions)
    WHERE channel_group IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       100 * actual_proceeds / nullif(sum(actual_proceeds) OVER channel, 0) AS actual_proceeds_share,
       100 * expected_proceeds / nullif(sum(expected_proceeds) OVER channel, 0) AS expected_proceeds_share,
       expected_proceeds - actual_proceeds AS proceeds_error,
       expected_proceeds / nullif(actual_proceeds, 0) AS error_ratio
FROM totals
WINDOW channel AS (PARTITION BY horizon, channel_group)
