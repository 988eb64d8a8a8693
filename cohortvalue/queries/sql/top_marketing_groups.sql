SELECT row_number() OVER (ORDER BY eur_proceeds_d100 DESC, channel_group, marketing_network_id, account_id,
                          campaign_name, campaign_id, adgroup_name, adgroup_id, target_market)::INT AS position, *
FROM $marketing_group_shares
QUALIFY position <= 10
