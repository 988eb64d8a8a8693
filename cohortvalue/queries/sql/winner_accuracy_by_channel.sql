SELECT grain, channel_group, count(*) AS n_rows, 100 * avg(actual_winner::INT) AS winners_pct,
       100 * avg((pred_winner_new = actual_winner)::INT) AS accuracy_new_pct,
       100 * avg((pred_winner_prod = actual_winner)::INT) AS accuracy_prod_pct,
       accuracy_new_pct - accuracy_prod_pct AS accuracy_gap
FROM $verdicts
WHERE channel_group IS NOT NULL
GROUP BY grain, channel_group
