-- Last year's day-0 payers with the latest day among them that has fully matured, and their age on that day.
SELECT *, max(report_date) OVER () - 100 AS inference_date, inference_date - report_date AS age
FROM $clean_signups
WHERE user_type = 'day0_payer' AND report_date BETWEEN '2024-03-20' AND '2025-03-20'
