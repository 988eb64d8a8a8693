WITH features AS (
    SELECT unnest(range(9)) AS place,
           unnest(['eur_marketing_spend', 'impressions', 'clicks', 'started_content', 'n_content_starts',
                   'finished_content', 'n_content_finishes', 'is_trial_subscription',
                   'is_trial_autorenewal_on_d0']) AS feature
), observed AS (
    SELECT unnest(range(9)) AS place,
           unnest([eur_marketing_spend, impressions, clicks, started_content, n_content_starts,
                   finished_content, n_content_finishes, is_trial_subscription, is_trial_autorenewal_on_d0]) AS x
    FROM $training_trials
), filled AS (
    SELECT *, coalesce(x, median(x) OVER (PARTITION BY place), 0) AS y FROM observed
)
SELECT feature, count(y) - count(x) AS n_missing, coalesce(median(x), 0) AS fill_value, coalesce(avg(y), 0) AS mean,
       if(min(y) < max(y), stddev_pop(y), 1) AS scale
FROM features LEFT JOIN filled USING (place)
GROUP BY feature
