-- The incumbent's table under the comparison's column names.
SELECT report_date, channel_group, marketing_network_id, account_id, campaign_id, adgroup_id, target_market,
       signups AS signups_prod, if(isnan(eur_marketing_spend), NULL, eur_marketing_spend) AS spend_prod,
       if(isnan(eur_b2c_proceeds_d8), NULL, eur_b2c_proceeds_d8) AS actual_prod,
       if(isnan(eur_exp_proceeds_d8), NULL, eur_exp_proceeds_d8) AS forecast_prod
FROM incumbent_forecasts
