-- Signups in a segment that were 100 to 365 days old on the day of the extract.
SELECT * FROM $clean_signups WHERE user_type IS NOT NULL AND report_date BETWEEN '2024-03-20' AND '2024-12-10'
