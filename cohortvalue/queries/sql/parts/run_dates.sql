-- Every day of the backfill range, which includes the scoring day.
SELECT day::DATE AS run_date FROM generate_series(DATE '2024-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS days(day)
