WITH pairs AS (
    SELECT n.* EXCLUDE (signups_new, spend_new, actual_new, forecast_new),
           signups_new, signups_prod, spend_new, spend_prod, actual_new, actual_prod,
           if(forecast_new < 1, 0, forecast_new) AS forecast_new,
           if(forecast_prod < 1, 0, forecast_prod) AS forecast_prod
    FROM $challenger_rows n
    JOIN $incumbent_rows p ON n.report_date = p.report_date AND n.adgroup_id IS NOT DISTINCT FROM p.adgroup_id
    WHERE spend_new > 0 AND (actual_new + actual_prod + forecast_new + forecast_prod) IS NOT NULL
)
SELECT *, abs(forecast_new - actual_new) AS abs_error_new, abs(forecast_prod - actual_new) AS abs_error_prod,
       if(actual_new = 0, 100 * sign(abs_error_new), abs_error_new / actual_new * 100) AS pct_error_new,
       if(actual_new = 0, 100 * sign(abs_error_prod), abs_error_prod / actual_new * 100) AS pct_error_prod,
       CASE WHEN abs_error_new < abs_error_prod THEN 'new' WHEN abs_error_new > abs_error_prod THEN 'production'
            ELSE 'equal' END AS better_model
FROM pairs
