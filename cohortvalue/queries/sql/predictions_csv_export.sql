SELECT 'predictions_' || inference_date AS export_name, count(*) AS n_rows, count(nullif(user_id, '')) AS n_users,
       count(DISTINCT nullif(campaign_name, '')) AS n_campaign_names,
       sum(length(concat(campaign_name, adgroup_name)))::BIGINT AS name_chars,
       coalesce(sum(eur_marketing_spend), 0) AS total_spend, coalesce(sum(COLUMNS('expected_proceeds_')), 0)
FROM $clean_predictions
GROUP BY ALL
