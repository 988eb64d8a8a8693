-- Both models' accuracy, overall and per channel, for each way of lining them up.
WITH judged AS (
    SELECT 'daily' AS basis, channel_group, actual_new, actual_new AS actual_prod, forecast_new, forecast_prod
    FROM $comparison_pairs
    UNION ALL
    SELECT 'adgroup', channel_group, actual_new, actual_prod, forecast_new, forecast_prod FROM $adgroup_total_errors
    UNION ALL
    SELECT 'strict', n.channel_group, actual_new, actual_new, forecast_new, forecast_prod
    FROM $challenger_rows n JOIN $incumbent_rows p
      ON n.report_date = p.report_date
     AND n.channel_group IS NOT DISTINCT FROM p.channel_group
     AND n.marketing_network_id IS NOT DISTINCT FROM p.marketing_network_id
     AND n.account_id IS NOT DISTINCT FROM p.account_id
     AND n.campaign_id IS NOT DISTINCT FROM p.campaign_id
     AND n.adgroup_id IS NOT DISTINCT FROM p.adgroup_id
     AND n.target_market IS NOT DISTINCT FROM p.target_market
), errors AS (
    SELECT basis, channel_group, (actual_new + forecast_new + forecast_prod) IS NOT NULL AS complete,
           if(complete, actual_new, NULL) AS a_new, if(complete, actual_prod, NULL) AS a_prod,
           abs(forecast_new - a_new) AS e_new, abs(forecast_prod - a_prod) AS e_prod
    FROM judged
), scoped AS (
    SELECT 'overall' AS scope, * REPLACE ('all' AS channel_group) FROM errors
    UNION ALL
    SELECT 'channel', * FROM errors WHERE channel_group IS NOT NULL
    UNION ALL BY NAME
    SELECT 'overall' AS scope, 'all' AS channel_group, unnest(['daily', 'adgroup', 'strict']) AS basis
)
SELECT basis, scope, channel_group, count(complete) AS n_pairs, count(e_new) AS n_rows,
       avg(e_new) AS mae_new, avg(e_prod) AS mae_prod,
       sqrt(avg(e_new ** 2)) AS rmse_new, sqrt(avg(e_prod ** 2)) AS rmse_prod,
       avg(if(a_new = 0, 100 * sign(e_new), e_new / a_new * 100)) AS mape_new,
       avg(if(a_prod = 0, 100 * sign(e_prod), e_prod / a_prod * 100)) AS mape_prod,
       CASE WHEN n_rows < 2 THEN NULL WHEN min(a_new) = max(a_new) THEN (mae_new = 0)::DOUBLE
            ELSE 1 - rmse_new ** 2 / var_pop(a_new) END AS r2_new,
       CASE WHEN n_rows < 2 THEN NULL WHEN min(a_prod) = max(a_prod) THEN (mae_prod = 0)::DOUBLE
            ELSE 1 - rmse_prod ** 2 / var_pop(a_prod) END AS r2_prod,
       if(mae_prod <= 0, 0, 100 * (1 - mae_new / mae_prod)) AS mae_improvement,
       if(rmse_prod <= 0, 0, 100 * (1 - rmse_new / rmse_prod)) AS rmse_improvement,
       if(mape_prod <= 0, 0, 100 * (1 - mape_new / mape_prod)) AS mape_improvement,
       r2_new - r2_prod AS r2_difference,
       count(*) FILTER (e_new < e_prod) AS n_new_better, count(*) FILTER (e_new > e_prod) AS n_prod_better,
       count(*) FILTER (e_new = e_prod) AS n_equal, 100 * n_new_better / nullif(n_rows, 0) AS new_better_pct
FROM scoped
GROUP BY basis, scope, channel_group
