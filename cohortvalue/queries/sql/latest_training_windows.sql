SELECT horizon, reference_date, user_id, report_date, if(horizon = 8, eur_proceeds_d8, eur_proceeds_d100) AS proceeds
FROM $clean_signups
JOIN (SELECT max(report_date) AS reference_date, unnest([8, 100]) AS horizon FROM signups)
  ON report_date BETWEEN reference_date - horizon - 365 AND reference_date - horizon - 1
