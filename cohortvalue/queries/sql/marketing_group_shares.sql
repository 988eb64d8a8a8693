WITH totals AS (
    SELECT channel_group, marketing_network_id, account_id, campaign_name, campaign_id, adgroup_name, adgroup_id,
           target_market, coalesce(sum(eur_proceeds_d100), 0) AS eur_proceeds_d100
    FROM $matured_signups GROUP BY ALL
)
SELECT *, 100 * eur_proceeds_d100 / nullif(sum(eur_proceeds_d100) OVER (), 0) AS proceeds_share
FROM totals
WHERE COLUMNS(*) IS NOT NULL
