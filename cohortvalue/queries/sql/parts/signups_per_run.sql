-- Each signup once for every run date that uses it, with its age and country group on that date.
SELECT run_date, run_date - report_date AS age, s.*,
       coalesce(t.signup_country_group, CASE WHEN user_id IS NOT NULL THEN 'other' END) AS signup_country_group
FROM $run_dates d
JOIN $clean_signups s ON report_date BETWEEN run_date - 280 AND run_date
LEFT JOIN $geo_tier_history t ON t.as_of = run_date AND t.geo = s.geo
