WITH models AS (
    FROM (VALUES ('trial', 'trial', 8), ('lag_d8', 'lag_payer', 8), ('lag_d100', 'lag_payer', 100))
        AS listed(model, user_type, horizon)
), training AS (
    SELECT run_date AS inference_date, *
    FROM $signups_per_run JOIN models USING (user_type)
    WHERE age BETWEEN horizon + 1 AND horizon + 180
), numbers AS (
    SELECT inference_date, model,
           unnest(['eur_marketing_spend', 'impressions', 'clicks', 'started_content', 'n_content_starts',
                   'finished_content', 'n_content_finishes']
                  || if(model = 'trial', ['is_trial_subscription', 'is_trial_autorenewal_on_d0'], ['space_user']))
               AS feature,
           unnest([eur_marketing_spend, impressions, clicks, started_content, n_content_starts, finished_content,
                   n_content_finishes]
                  || if(model = 'trial', [is_trial_subscription, is_trial_autorenewal_on_d0], [space_user])) AS x
    FROM training
), fills AS (
    SELECT inference_date, model, feature, coalesce(median(x), 0) AS fill_value FROM numbers GROUP BY ALL
), filled AS (
    SELECT *, coalesce(x, fill_value) AS y FROM numbers JOIN fills USING (inference_date, model, feature)
), categories AS (
    SELECT inference_date, model, feature, coalesce(seen, if(model = 'trial', NULL, 'missing')) AS category,
           count(*) AS n_rows
    FROM (
        SELECT inference_date, model,
               unnest(['channel_group', 'marketing_network_id', 'target_market', 'signup_country_group',
                       'signup_client_platform', if(model = 'trial', 'plan_tier', NULL)]) AS feature,
               unnest([channel_group, marketing_network_id, target_market, signup_country_group,
                       signup_client_platform, plan_tier]) AS seen
        FROM training
    )
    WHERE feature IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT inference_date, model, feature, NULL AS category, count(y) - count(x) AS n_missing, fill_value,
       if(model = 'trial', avg(y), NULL) AS mean,
       if(model = 'trial', if(min(y) < max(y), stddev_pop(y), 1), NULL) AS scale,
       NULL AS position, NULL AS n_rows, NULL AS is_fill
FROM filled
GROUP BY inference_date, model, feature, fill_value
UNION ALL
SELECT inference_date, model, feature, category, NULL, NULL, NULL, NULL,
       (row_number() OVER (PARTITION BY inference_date, model, feature ORDER BY category) - 1)::INTEGER, n_rows,
       if(model = 'trial',
          row_number() OVER (PARTITION BY inference_date, model, feature ORDER BY n_rows DESC, category) = 1,
          category = 'missing')
FROM categories
