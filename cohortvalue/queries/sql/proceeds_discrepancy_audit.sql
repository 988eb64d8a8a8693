SELECT report_date, channel_group, marketing_network_id, campaign_name, adgroup_name, adgroup_id, actual_new,
       actual_prod, abs(actual_new - actual_prod) AS proceeds_diff,
       if(actual_prod = 0, 100 * sign(proceeds_diff), proceeds_diff / abs(actual_prod) * 100) AS proceeds_rel_diff
FROM $comparison_pairs
WHERE proceeds_rel_diff > 1
