WITH totals AS (
    SELECT adgroup_id,
           first(channel_group ORDER BY channel_group IS NULL, report_date, channel_group) AS channel_group,
           first(marketing_network_id
                 ORDER BY marketing_network_id IS NULL, report_date, marketing_network_id) AS marketing_network_id,
           count(*) AS n_pairs, coalesce(sum(COLUMNS('^(spend|actual|forecast)_')), 0)
    FROM $comparison_pairs WHERE adgroup_id IS NOT NULL GROUP BY adgroup_id
)
SELECT *, abs(forecast_new - actual_new) AS abs_error_new, abs(forecast_prod - actual_prod) AS abs_error_prod,
       if(actual_new = 0, 100 * sign(abs_error_new), abs_error_new / actual_new * 100) AS pct_error_new,
       if(actual_prod = 0, 100 * sign(abs_error_prod), abs_error_prod / actual_prod * 100) AS pct_error_prod,
       CASE WHEN abs_error_new < abs_error_prod THEN 'new' WHEN abs_error_new > abs_error_prod THEN 'production'
            ELSE 'equal' END AS better_model
FROM totals
