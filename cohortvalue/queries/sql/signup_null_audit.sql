WITH counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (user_type, geo))) FROM $clean_signups
)
SELECT column_name, n_rows, n_rows - n_present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present)
