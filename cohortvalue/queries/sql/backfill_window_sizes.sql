WITH runs AS (
    SELECT run_date, unnest(['trial', 'day0_payer', 'lag_payer', 'none']) AS segment FROM $run_dates
), daily AS (
    SELECT report_date, coalesce(user_type, 'none') AS segment, count(*) AS n FROM $clean_signups GROUP BY ALL
)
SELECT run_date AS inference_date, segment AS user_type,
       coalesce(sum(n) FILTER (report_date = run_date), 0)::BIGINT AS n_inference,
       coalesce(sum(n) FILTER (run_date - report_date BETWEEN 9 AND 188), 0)::BIGINT AS n_train_d8,
       coalesce(sum(n) FILTER (run_date - report_date BETWEEN 101 AND 280), 0)::BIGINT AS n_train_d100,
       n_inference > 0 AND CASE segment WHEN 'trial' THEN n_train_d8 > 0 WHEN 'day0_payer' THEN n_train_d100 > 0
                                WHEN 'lag_payer' THEN n_train_d8 > 0 AND n_train_d100 > 0 ELSE false END AS is_runnable
FROM runs LEFT JOIN daily USING (segment)
GROUP BY run_date, segment
