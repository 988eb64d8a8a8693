SELECT report_date, count(*) AS n_ads, avg((pred_winner_new = actual_winner)::INT) AS new_accuracy,
       avg((pred_winner_prod = actual_winner)::INT) AS prod_accuracy
FROM $daily_winner_analysis
GROUP BY ALL
