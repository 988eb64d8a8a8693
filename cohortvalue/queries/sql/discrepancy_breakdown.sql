WITH cuts AS (
    SELECT unnest(['channel', 'network', 'date']) AS dimension,
           unnest([channel_group, marketing_network_id, report_date::VARCHAR]) AS group_value,
           proceeds_diff AS d, proceeds_rel_diff AS r
    FROM $proceeds_discrepancy_audit
)
SELECT dimension, group_value, count(*) AS n_rows,
       avg(d) AS mean_diff, median(d) AS median_diff, stddev_samp(d) AS std_diff,
       avg(r) AS mean_rel_diff, median(r) AS median_rel_diff, stddev_samp(r) AS std_rel_diff
FROM cuts
WHERE group_value IS NOT NULL
GROUP BY ALL
