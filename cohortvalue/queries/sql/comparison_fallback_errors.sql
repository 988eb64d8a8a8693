WITH errors AS (
    SELECT n.channel_group, n.marketing_network_id,
           abs(if(forecast_new < 1, 0, forecast_new) - actual_new) AS e_new,
           abs(if(forecast_prod < 1, 0, forecast_prod) - actual_new) AS e_prod
    FROM $challenger_rows n JOIN $incumbent_rows p
      ON n.report_date = p.report_date
     AND n.channel_group IS NOT DISTINCT FROM p.channel_group
     AND n.marketing_network_id IS NOT DISTINCT FROM p.marketing_network_id
    WHERE spend_new > 0 AND (actual_new + actual_prod + forecast_new + forecast_prod) IS NOT NULL
)
SELECT channel_group, marketing_network_id, count(*) AS n_pairs, avg(e_new) AS mae_new, avg(e_prod) AS mae_prod,
       sqrt(avg(e_new ** 2)) AS rmse_new, sqrt(avg(e_prod ** 2)) AS rmse_prod
FROM errors
GROUP BY ALL
