WITH sides AS (
    SELECT true AS is_new, * FROM $challenger_rows
    UNION ALL BY NAME
    SELECT false AS is_new, * FROM $incumbent_rows WHERE report_date IN (SELECT report_date FROM $challenger_rows)
), keyed AS (
    SELECT is_new, report_date, unnest(['adgroup', 'strict', 'fallback']) AS key_set,
           unnest([[adgroup_id],
                   [adgroup_id, channel_group, marketing_network_id, account_id, campaign_id, target_market],
                   [channel_group, marketing_network_id]]) AS key
    FROM sides
), sizes AS (
    SELECT key_set, report_date, key, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_prod
    FROM keyed GROUP BY ALL
)
SELECT key_set, count(*) FILTER (n_new > 0) AS n_keys_new, count(*) FILTER (n_prod > 0) AS n_keys_prod,
       count(*) FILTER (n_new * n_prod > 0) AS n_common_keys, coalesce(sum(n_new * n_prod), 0)::BIGINT AS n_pairs
FROM unnest(['adgroup', 'strict', 'fallback']) AS key_sets(key_set) LEFT JOIN sizes USING (key_set)
GROUP BY ALL
