WITH totals AS (
    SELECT report_date, channel_group, marketing_network_id, account_id, campaign_name, campaign_id, adgroup_name,
           adgroup_id, target_market, count(user_id) AS total_users,
           coalesce(sum(eur_marketing_spend), 0) AS total_spend, coalesce(sum(COLUMNS('_proceeds_')), 0)
    FROM $clean_predictions
    WHERE (channel_group || marketing_network_id || account_id || campaign_name || campaign_id || adgroup_name
           || adgroup_id || target_market) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       if(total_spend = 0, 0, expected_proceeds_d8 / total_spend) AS exp_roi_d8,
       if(total_spend = 0, 0, expected_proceeds_d100 / total_spend) AS exp_roi_d100,
       if(total_spend = 0, 0, eur_proceeds_d8 / total_spend) AS actual_roi_d8,
       if(total_spend = 0, 0, eur_proceeds_d100 / total_spend) AS actual_roi_d100,
       total_spend / greatest(total_users, 1) AS cpa
FROM totals
