SELECT * EXCLUDE (run_date) FROM $classes_per_run WHERE run_date = '2025-01-01'
