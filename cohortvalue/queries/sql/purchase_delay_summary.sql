SELECT count(*) AS n_rows, avg(delay) AS mean_days, stddev_samp(delay) AS std_days, min(delay)::INT AS min_days,
       quantile_cont(delay, 0.25) AS q1_days, median(delay) AS median_days, quantile_cont(delay, 0.75) AS q3_days,
       max(delay)::INT AS max_days
FROM $purchase_delays
