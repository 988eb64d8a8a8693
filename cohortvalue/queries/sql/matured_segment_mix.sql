SELECT horizon, user_type, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY horizon) AS share_pct
FROM (SELECT *, unnest([8, 100]) AS horizon FROM $clean_signups)
WHERE user_type IS NOT NULL AND DATE '2025-03-20' - report_date BETWEEN horizon AND 365
GROUP BY horizon, user_type
