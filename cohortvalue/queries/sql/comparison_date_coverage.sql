WITH n AS $challenger_rows,
p AS (SELECT * FROM $incumbent_rows WHERE forecast_prod IS NOT NULL),
pairs AS (
    SELECT n.report_date, actual_new, forecast_new, actual_prod
    FROM n JOIN p ON n.report_date = p.report_date AND n.adgroup_id IS NOT DISTINCT FROM p.adgroup_id
    WHERE spend_new > 0
), days AS (
    SELECT report_date, count(*) FILTER (spend_new > 0) AS n_new,
           (SELECT count(*) FROM p WHERE p.report_date = n.report_date) AS n_prod
    FROM n GROUP BY report_date
)
SELECT days.report_date, n_new, n_prod, count(pairs.report_date) AS n_pairs,
       n_pairs - count(actual_new) AS n_null_actual_new, n_pairs - count(forecast_new) AS n_null_forecast_new,
       n_pairs - count(actual_prod) AS n_null_actual_prod, count(actual_new + forecast_new + actual_prod) AS n_complete
FROM days LEFT JOIN pairs ON days.report_date = pairs.report_date
GROUP BY days.report_date, n_new, n_prod
