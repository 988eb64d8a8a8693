-- The challenger's table under the comparison's column names.
SELECT report_date::DATE AS report_date, channel_group, marketing_network_id, account_id, campaign_name, campaign_id,
       adgroup_name, adgroup_id, target_market, total_users AS signups_new,
       if(isnan(total_spend), NULL, total_spend) AS spend_new,
       if(isnan(eur_proceeds_d8), NULL, eur_proceeds_d8) AS actual_new,
       if(isnan(expected_proceeds_d8), NULL, expected_proceeds_d8) AS forecast_new
FROM challenger_forecasts
