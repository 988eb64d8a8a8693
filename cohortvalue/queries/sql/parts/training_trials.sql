-- The trials that a run on the scoring day learns from.
SELECT * FROM $grouped_signups WHERE user_type = 'trial' AND report_date BETWEEN '2024-06-27' AND '2024-12-23'
