-- Every run date's signups, forecast from that date's historical purchase rates.
WITH history AS (
    SELECT run_date, product_name, signup_country_group, CASE WHEN eur_proceeds_d8 > 0 THEN eur_proceeds_d8 END AS paid
    FROM $signups_per_run WHERE user_type = 'trial' AND age BETWEEN 9 AND 188
), cells AS (
    SELECT run_date, product_name, signup_country_group, avg(paid) AS cell_mean
    FROM history GROUP BY ALL HAVING count(paid) >= 10
), products AS (
    SELECT run_date, product_name, avg(paid) AS product_mean FROM history GROUP BY ALL
), overall AS (
    SELECT run_date, avg(paid) AS overall_mean, count(paid) / count(*) AS rate FROM history GROUP BY ALL
), late AS (
    SELECT run_date, sum(share * class_value) FILTER (horizon = 8) AS d8,
           sum(share * class_value) FILTER (horizon = 100) AS d100
    FROM $classes_per_run GROUP BY ALL HAVING count(DISTINCT horizon) = 2
), cohort AS (
    SELECT run_date, user_id, user_type, product_name, signup_country_group, eur_proceeds_d8, eur_proceeds_d100
    FROM $signups_per_run WHERE report_date = run_date
)
SELECT cohort.*, rate * coalesce(cell_mean, product_mean, overall_mean) AS expected_proceeds_d8,
       expected_proceeds_d8 AS expected_proceeds_d100
FROM cohort
JOIN overall USING (run_date)
LEFT JOIN products USING (run_date, product_name)
LEFT JOIN cells USING (run_date, product_name, signup_country_group)
WHERE user_type = 'trial'
UNION ALL
SELECT cohort.*, greatest(d8, 0), greatest(d100, d8, 0)
FROM cohort JOIN late USING (run_date) WHERE user_type = 'lag_payer'
UNION ALL
SELECT run_date, user_id, user_type, product_name, signup_country_group, eur_proceeds_d8, eur_proceeds_d100,
       expected_proceeds_d8, expected_proceeds_d100
FROM $day0_forecasts_per_run
