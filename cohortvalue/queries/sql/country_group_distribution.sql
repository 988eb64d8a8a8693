SELECT signup_country_group, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM $grouped_signups
WHERE signup_country_group IS NOT NULL
GROUP BY signup_country_group
