-- Signups with NaN as null, their segment and their place.
SELECT *,
       CASE WHEN is_trial_subscription = 1 THEN 'trial'
            WHEN is_trial_subscription = 0 AND eur_proceeds_d0 > 0 THEN 'day0_payer'
            WHEN is_trial_subscription = 0 AND eur_proceeds_d0 = 0 THEN 'lag_payer' END AS user_type,
       CASE WHEN signup_country = 'US' THEN 'US-' || us_state ELSE signup_country END AS geo
FROM (
    SELECT * REPLACE (
        if(isnan(eur_marketing_spend), NULL, eur_marketing_spend) AS eur_marketing_spend,
        if(isnan(impressions), NULL, impressions) AS impressions,
        if(isnan(clicks), NULL, clicks) AS clicks,
        if(isnan(eur_proceeds_d0), NULL, eur_proceeds_d0) AS eur_proceeds_d0,
        if(isnan(eur_proceeds_d8), NULL, eur_proceeds_d8) AS eur_proceeds_d8,
        if(isnan(eur_proceeds_d100), NULL, eur_proceeds_d100) AS eur_proceeds_d100)
    FROM signups
)
