SELECT row_number() OVER (ORDER BY proceeds_rel_diff DESC, proceeds_diff DESC, report_date, channel_group,
                          marketing_network_id, campaign_name, adgroup_name, actual_new, actual_prod)::INT AS position,
       * EXCLUDE (adgroup_id)
FROM $proceeds_discrepancy_audit
QUALIFY position <= 10
